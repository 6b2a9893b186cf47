"""Integrity checks and table-change jobs compared with reference SQL."""

from __future__ import annotations

import os

import pytest

from martlet.plans import accounts as A
from martlet.plans import changes as C
from martlet.plans import integrity as I
from martlet.plans import timelines as L
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

PAIRS = [
    (I.column_profile, I.COLUMN_PROFILE_SQL),
    (I.check_not_null, I.CHECK_NOT_NULL_SQL),
    (I.check_unique_email, I.CHECK_UNIQUE_EMAIL_SQL),
    (I.check_line_key_unique, I.CHECK_LINE_KEY_UNIQUE_SQL),
    (I.check_foreign_key, I.CHECK_FOREIGN_KEY_SQL),
    (I.check_expression, I.CHECK_EXPRESSION_SQL),
    (I.check_domain, I.CHECK_DOMAIN_SQL),
    (I.guard_line_quantity, I.GUARD_LINE_QUANTITY_SQL),
    (I.delete_restrict_customers, I.DELETE_RESTRICT_CUSTOMERS_SQL),
    (I.delete_cascade_customers, I.DELETE_CASCADE_CUSTOMERS_SQL),
    (I.delete_set_null_categories, I.DELETE_SET_NULL_CATEGORIES_SQL),
    (I.line_integrity_report, I.LINE_INTEGRITY_REPORT_SQL),
    (C.cdc_apply_orders, C.CDC_APPLY_ORDERS_SQL),
    (C.cdc_apply_customers, C.CDC_APPLY_CUSTOMERS_SQL),
    (C.status_change_audit, C.STATUS_CHANGE_AUDIT_SQL),
    (C.denormalize_order_total, C.DENORMALIZE_ORDER_TOTAL_SQL),
    (C.expire_stale_pending_orders, C.EXPIRE_STALE_PENDING_ORDERS_SQL),
    (C.purge_old_cancelled_orders, C.PURGE_OLD_CANCELLED_ORDERS_SQL),
    (C.append_new_orders, C.APPEND_NEW_ORDERS_SQL),
    (C.refresh_dim_customer, C.REFRESH_DIM_CUSTOMER_SQL),
    (C.upsert_contact_details, C.UPSERT_CONTACT_DETAILS_SQL),
    (A.merge_customer_accounts, A.MERGE_CUSTOMER_ACCOUNTS_SQL),
    (L.price_change_effect, L.PRICE_CHANGE_EFFECT_SQL),
    (L.order_status_durations, L.ORDER_STATUS_DURATIONS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_job_matches_sql(spark, query, sql, folder_name):
    folder = os.path.join(data_root(), folder_name)
    got = rows_of_spark(query(spark, folder))
    want = rows_of_duck(duck(folder), sql)
    assert got, "expected a non-empty result"
    assert_same_rows(got, want)
