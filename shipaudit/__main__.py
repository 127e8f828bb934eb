"""Command line: ``python -m shipaudit <job> [options]`` runs one file-level job.

Spark settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or ``spark-defaults.conf``; the checkpoint folder must be
shared by all executors.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from shipaudit import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shipaudit", description=__doc__)
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("reconcile", help="billed charges against recorded fees, as a stamped run")
    p.add_argument("--charges", required=True)
    p.add_argument("--shipments", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--stamp")
    p.add_argument("--count-package-once", action="store_true")

    p = sub.add_parser("rerate", help="price a consolidator invoice from the rate card")
    p.add_argument("--orders", required=True)
    p.add_argument("--invoice", required=True)
    p.add_argument("--card", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("normalize-manifest", help="normalise a packed manifest and merge it into the master")
    p.add_argument("--packed", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--master", required=True)

    for name, arg in (("enrich-postal", "--report"), ("enrich-freight", "--report"), ("enrich-express", "--invoice")):
        p = sub.add_parser(name, help=f"{name.split('-')[1]} report with manifest costs")
        p.add_argument(arg, required=True, dest="source")
        p.add_argument("--master", required=True)
        p.add_argument("--out", required=True)

    p = sub.add_parser("order-totals", help="express order totals beside recorded fees")
    p.add_argument("--invoice", required=True)
    p.add_argument("--shipments", required=True)
    p.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shipaudit-{args.job}").getOrCreate()
    result = None
    if args.job == "reconcile":
        result = jobs.reconcile_files(spark, args.charges, args.shipments, args.out, args.stamp, args.count_package_once)
    elif args.job == "rerate":
        jobs.rerate_files(spark, args.orders, args.invoice, args.card, args.out)
    elif args.job == "normalize-manifest":
        result = jobs.normalize_manifest_files(spark, args.packed, args.out, args.master)
    elif args.job == "enrich-postal":
        jobs.enrich_postal_files(spark, args.source, args.master, args.out)
    elif args.job == "enrich-freight":
        result = jobs.enrich_freight_files(spark, args.source, args.master, args.out)
    elif args.job == "enrich-express":
        jobs.enrich_express_files(spark, args.source, args.master, args.out)
    elif args.job == "order-totals":
        jobs.order_totals_files(spark, args.invoice, args.shipments, args.out)
    print(json.dumps({"job": args.job, "result": result}))


if __name__ == "__main__":
    main()
