"""Quality checks and profiles run on the warehouse's source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import is_live
from tessera.plans.common import Sources
from tessera.quality import profile
from tessera.quality.checks import (
    DomainRule, Rule, content_reconcile, count_reconcile, domain_report, duplicate_keys, join_fanout,
    null_report, row_violations, rule_report, validity_chain_issues,
)

# Allowed values per column, named 'table.column'.
ORDER_FLAGS = ["Y", "N"]
ORDER_STATUSES = ["10", "20", "30", "40", "90"]
RETURN_FLAGS = ["N", "R", "A"]
QTY_RANGE = (0, 10000)
PHONE_PATTERN = r"^[0-9]{11}\z"
BIRTH_RANGE = (dt.date(1900, 1, 2), dt.date(2025, 1, 1))


def dq_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Order-line keys (order_id, line_id) that occur more than once, with their row counts."""
    dups = duplicate_keys(Sources(spark, base).order_lines, ["order_id", "line_id"], "rows")
    return dups.select("order_id", "line_id", F.col("rows").cast("bigint"))


def dq_not_null(spark: SparkSession, base: str) -> DataFrame:
    """NULL counts and rates for every member column with up to three sample user ids."""
    return null_report(Sources(spark, base).members, "user_id", 3)


def dq_value_domain(spark: SparkSession, base: str) -> DataFrame:
    """Values outside their allowed set, range or pattern, per rule; NULLs are not counted."""
    src = Sources(spark, base)
    return domain_report({
        "trade_orders": (src.trade_orders, [
            DomainRule("trade_orders.del_flag", "del_flag", allowed=ORDER_FLAGS),
            DomainRule("trade_orders.order_status", "order_status", allowed=ORDER_STATUSES)]),
        "order_lines": (src.order_lines, [
            DomainRule("order_lines.return_flag", "return_flag", allowed=RETURN_FLAGS),
            DomainRule("order_lines.qty", "qty", low=QTY_RANGE[0], high=QTY_RANGE[1])]),
        "members": (src.members, [
            DomainRule("members.phone", "phone", pattern=PHONE_PATTERN),
            DomainRule("members.birth_date", "birth_date", low=BIRTH_RANGE[0], high=BIRTH_RANGE[1])]),
    })


def dq_row_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Order lines shipped before their order was created."""
    src = Sources(spark, base)
    j = src.order_lines.select("order_id", "line_id", "ship_time").join(
        src.trade_orders.select("order_id", "create_time"), "order_id")
    return row_violations(j, F.col("ship_time") < F.col("create_time")).select(
        "order_id", "line_id", "ship_time", "create_time")


def dq_count_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Live metric rows per month against rows of the monthly analysis grain."""
    live = Sources(spark, base).contract_metrics.where(is_live())
    grain = live.select("contract_no", "contract_id", "contrcat_key", "pu_id", "currency_code", "period_id").distinct()
    out = count_reconcile(live.select("period_id"), grain.select("period_id"), "period_id")
    return out.select("period_id", "source_rows", "target_rows", "ratio")


def dq_content_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Orders reconciled with what payments say: missing, extra and differing rows by order_id.

    Expected is the order table; actual carries the paid total as the order
    amount where an order has payments, plus payment-only orders.
    """
    src = Sources(spark, base)
    cols = ["order_id", "cust_id", "order_amount", "order_status"]
    expected = src.trade_orders.select(*cols)
    paid = (src.payments.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.sum(F.coalesce("pay_amount", F.lit(0))).alias("_paid")))
    actual = expected.join(paid, "order_id", "full_outer").select(
        "order_id", "cust_id",
        F.when(F.col("_paid").isNotNull(), F.col("_paid")).otherwise(F.col("order_amount")).alias("order_amount"),
        "order_status")
    return content_reconcile(expected, actual, ["order_id"], cols[1:])


def dq_validity_chain(spark: SparkSession, base: str) -> DataFrame:
    """Gaps, overlaps, inverted intervals and several active versions among live unit versions."""
    live = Sources(spark, base).pu_versions.where(is_live())
    return validity_chain_issues(live, "pu_id", "pu_key", "scd_active_begin_date", "scd_active_end_date",
                                 "scd_active_ind")


def dq_join_fanout(spark: SparkSession, base: str) -> DataFrame:
    """How much joining orders to lines and to payments would multiply rows."""
    src = Sources(spark, base)
    orders = src.trade_orders.select("order_id")
    return join_fanout(orders, src.order_lines.select("order_id"), "order_id", "order_lines").unionByName(
        join_fanout(orders, src.payments.select("order_id"), "order_id", "payments"))


def dq_rule_set(spark: SparkSession, base: str) -> DataFrame:
    """A declared rule set over metrics, invoices and contracts, evaluated into one report."""
    src = Sources(spark, base)
    cm, im = src.contract_metrics, src.invoice_metrics
    orphans = cm.join(src.contracts.select(F.col("contract_key").alias("contrcat_key")), "contrcat_key", "left_anti") \
        .agg(F.count(F.lit(1)).alias("violations"))
    dup_rows = (im.groupBy(*im.columns).agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("violations")))
    rules = [
        Rule("cm_null_pu", "contract_metrics", 0, "FAIL", condition=F.col("pu_id").isNull()),
        Rule("cm_bad_flag", "contract_metrics", 100, "WARN",
             condition=~F.coalesce(F.col("del_flag").isin("Y", "N"), F.lit(False))),
        Rule("cm_orphan_contract", "contract_metrics", 0, "WARN", count=orphans),
        Rule("im_dup_rows", "invoice_metrics", 0, "FAIL", count=dup_rows),
        Rule("im_neg_usd", "invoice_metrics", 1000, "WARN", condition=F.col("inv_inst_amt_usd") < 0),
    ]
    return rule_report({"contract_metrics": cm, "invoice_metrics": im}, rules)


def profile_key_uniqueness(spark: SparkSession, base: str) -> DataFrame:
    """Candidate business keys under their joins' filters."""
    src = Sources(spark, base)
    pv = src.pu_versions
    parts = [
        profile.key_uniqueness(src.contract_metrics.where(is_live()), ["contrcat_key", "pu_id", "rpt_code", "period_id"],
                               "contract_metrics(contrcat_key,pu_id,rpt_code,period_id)"),
        profile.key_uniqueness(src.order_lines.where(is_live()), ["order_id", "line_id"], "order_lines(order_id,line_id)"),
        profile.key_uniqueness(pv.where(is_live() & (F.col("scd_active_ind") == 1)), ["pu_id"], "pu_versions(pu_id)"),
        profile.key_uniqueness(pv, ["pu_key"], "pu_versions(pu_key)"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_key_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Overlap of customer ids with member ids and of invoice with metric contract numbers."""
    src = Sources(spark, base)
    return profile.key_overlap(src.trade_orders, "cust_id", src.members, "user_id",
                               "trade_orders.cust_id~members.user_id").unionByName(
        profile.key_overlap(src.invoice_heads, "contract_no", src.contract_metrics, "contract_no",
                            "invoice_heads.contract_no~contract_metrics.contract_no"))


def profile_match_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of live metric rows that find their contract and their active unit version."""
    src = Sources(spark, base)
    fact = src.contract_metrics.where(is_live())
    return profile.match_rate(fact, {
        "contracts": (src.contracts.where(is_live()), "contrcat_key", "contract_key"),
        "pu_versions": (src.pu_versions.where(is_live() & (F.col("scd_active_ind") == 1)), "pu_id", "pu_id"),
    })


def profile_columns(spark: SparkSession, base: str) -> DataFrame:
    """Row count, size band, NULL rate and distinct values of every order column."""
    return profile.column_profile(Sources(spark, base).trade_orders)


def profile_dirty_values(spark: SparkSession, base: str) -> DataFrame:
    """Order text columns that will become numbers or dates, with values missing the pattern."""
    return profile.dirty_values(Sources(spark, base).trade_orders,
                                {"amount_str": "number", "biz_date_str": "date", "cust_id": "number"})


def profile_type_fit(spark: SparkSession, base: str) -> DataFrame:
    """Rows that would overflow, lose precision, fail to convert or change meaning in the target types."""
    src = Sources(spark, base)
    name, uname = F.col("product_name"), F.col("user_name")
    usd, phone = F.col("rpt_value_usd"), F.col("phone")
    return profile.type_fit({
        "products": (src.products, [("products.product_name", "length_overflow", F.octet_length(name) > 50)]),
        "members": (src.members, [
            ("members.user_name", "length_overflow", F.octet_length(uname) > 12),
            ("members.user_name", "charset_semantics", uname.rlike(r"[^\x00-\x7F]")),
            ("members.phone", "type_incompatible", phone.isNotNull() & ~phone.rlike(r"^[0-9]+\z"))]),
        "contract_metrics": (src.contract_metrics, [
            ("contract_metrics.rpt_value_usd", "precision_loss", F.round(usd, 2) != usd)]),
    })


def profile_join_key_cast(spark: SparkSession, base: str) -> DataFrame:
    """How well text customer ids cast to and match integer member ids."""
    src = Sources(spark, base)
    return profile.join_key_cast(src.trade_orders, "cust_id", src.members, "user_id")


def profile_skew(spark: SparkSession, base: str) -> DataFrame:
    """Candidate distribution keys of the metric table judged by cardinality and heaviest value."""
    return profile.skew(Sources(spark, base).contract_metrics, ["contract_no", "pu_id", "rpt_code", "metric_id"])


def profile_row_survival(spark: SparkSession, base: str, as_of=dt.date(2025, 1, 1)) -> DataFrame:
    """Rows left after each filter and join of the analysis rule, ending with a join on the wrong key."""
    src = Sources(spark, base)
    contracts = src.contracts.where(is_live())
    versions = src.pu_versions.where(is_live() & (F.col("scd_active_ind") == 1)
                                     & (F.col("scd_active_end_date") >= F.lit(as_of))).select("pu_id")
    s1 = src.contract_metrics.select("contrcat_key", "contract_id", "pu_id", "rpt_code", "del_flag")
    s2 = s1.where(is_live())
    s3 = s2.where(F.col("rpt_code").isin("fbt_0001", "fbt_0002"))
    s4 = s3.join(contracts.select(F.col("contract_key").alias("contrcat_key")), "contrcat_key")
    s5 = s4.join(versions, "pu_id")
    s6 = s5.join(src.contracts.select(F.col("contract_key").alias("contract_id")), "contract_id")
    return profile.row_survival([("scan", s1), ("live", s2), ("code", s3), ("contract", s4), ("pu", s5),
                                 ("wrong_key", s6)])
