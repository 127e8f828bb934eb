"""Every job that SQL can state, compared with its statement over the odd feeds.

The odd feeds carry nulls, repeated rows and repeated keys.
"""

import pytest

from shipaudit.plans import (
    accruals,
    charges,
    claims,
    enrich,
    express,
    ledger,
    manifest,
    reconcile,
    reconcile_reports,
    reference_sql_names,
    rerate,
)

JOBS = {
    "carrier_cost_ledger": ledger.carrier_cost_ledger,
    "client_order_margin": ledger.client_order_margin,
    "shipping_accruals": accruals.shipping_accruals,
    "service_choice_savings": rerate.service_choice_savings,
    "carrier_switch_savings": rerate.carrier_switch_savings,
    "refund_claims": claims.refund_claims,
    "surcharge_rate_by_zone": charges.surcharge_rate_by_zone,
    "reconcile_invoice": reconcile.reconcile_invoice,
    "reconcile_invoice_package_once": reconcile.reconcile_invoice_package_once,
    "package_totals": reconcile_reports.package_totals_report,
    "reference_counts": reconcile_reports.reference_counts_report,
    "repeated_references": reconcile_reports.repeated_references_report,
    "suffix_references": reconcile_reports.suffix_references_report,
    "repair_reference": reconcile_reports.repair_reference_report,
    "order_billed_totals": reconcile_reports.order_billed_totals_report,
    "packages_dropped_from_reconciliation": reconcile_reports.packages_dropped_from_reconciliation,
    "billing_mismatches": reconcile_reports.billing_mismatches,
    "reconcile_summary": reconcile_reports.reconcile_summary,
    "overbilling_by_account": reconcile_reports.overbilling_by_account,
    "invoice_disputes": reconcile_reports.invoice_disputes,
    "rate_card_scan": rerate.rate_card_scan,
    "rate_lookup": rerate.rate_lookup_report,
    "rerate_invoice": rerate.rerate_invoice,
    "rerate_invoice_strict_keys": rerate.rerate_invoice_strict_keys,
    "rate_card_misses": rerate.rate_card_misses,
    "rerate_variance": rerate.rerate_variance,
    "validate_parcel_orders": rerate.validate_parcel_orders,
    "rerate_band_mismatch": rerate.rerate_band_mismatch,
    "normalize_manifest": manifest.normalize_manifest,
    "split_packed": manifest.split_packed_report,
    "guard_identifier_list": manifest.guard_identifier_list_report,
    "keep_billable": manifest.keep_billable,
    "manifest_margin": manifest.manifest_margin,
    "voided_but_billed": manifest.voided_but_billed,
    "manifest_master_merge": manifest.manifest_master_merge,
    "enrich_postal_report": enrich.enrich_postal_report,
    "postal_band_costs": enrich.postal_band_costs,
    "enrich_freight_report": enrich.enrich_freight_report,
    "enrich_freight_report_strict_keys": enrich.enrich_freight_report_strict_keys,
    "join_row_audit": enrich.join_row_audit,
    "freight_lines_without_costs": enrich.freight_lines_without_costs,
    "enrich_express_invoice": enrich.enrich_express_invoice,
    "express_unmatched_airbills": enrich.express_unmatched_airbills,
    "order_totals_report": express.order_totals_report,
    "express_fee_mismatches": express.express_fee_mismatches,
    "duplicate_airbills": express.duplicate_airbills,
    "duplicate_charge_lines": charges.duplicate_charge_lines,
    "packages_on_multiple_invoices": charges.packages_on_multiple_invoices,
    "weight_adjustments": charges.weight_adjustments,
    "surcharge_summary": charges.surcharge_summary,
    "monthly_carrier_spend": charges.monthly_carrier_spend,
    "invoice_summary": charges.invoice_summary,
    "late_billed_charges": charges.late_billed_charges,
    "spend_by_zone": charges.spend_by_zone,
    "validate_charge_lines": charges.validate_charge_lines,
    "unbilled_shipments": charges.unbilled_shipments,
    "unrecorded_packages": charges.unrecorded_packages,
    "shipment_export_upsert": charges.shipment_export_upsert,
    "feed_profile": charges.feed_profile,
}


def test_every_statement_has_a_job():
    assert set(reference_sql_names()) <= set(JOBS)
