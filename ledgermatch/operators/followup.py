"""Where to look when the ledgers disagree: the records that account for a break, the
days on which positions differ, closed months that changed, alerts since the last load,
and counterparty names that look misspelt."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions import clean_key, exchange_trade_date, fill_ref, null_token
from ledgermatch.operators.match import decimal_literal, value_gap
from ledgermatch.operators.upsert import fill_versions
from ledgermatch.schemas import (
    FILL_KEY,
    MATCH_KEY,
    QTY_MISMATCH,
    QTY_TOLERANCE,
    VALUE_MISMATCH,
    VALUE_SUM,
    VALUE_TOLERANCE,
)

QUANTITY = "decimal(25,4)"
POSITION = "decimal(38,4)"
#: Cents to a value; values are compared within buckets as wide as twice the tolerance.
_BUCKETS = int(1 / (2 * VALUE_TOLERANCE))
_STEP = QTY_TOLERANCE


def position_break_periods(report: DataFrame) -> DataFrame:
    """Each unbroken run of days on which the bank's and the exchange's position in a
    product with a counterparty differ, with the positions at its end.

    A position is all that was bought minus all that was sold so far. It only changes on
    trade days, so one row per trade day is enough, and no key has more rows than the
    calendar has days. ``last_day`` is missing while the positions still differ."""
    way = F.when(F.col("direction") == "BUY", 1).when(F.col("direction") == "SELL", -1).otherwise(0)
    key, sides = ["product", "counterparty"], ("bank", "exchange")
    days = report.groupBy(*key, "trade_date").agg(*[F.sum(F.col(f"{s}_quantity") * way).alias(s) for s in sides])
    in_order = Window.partitionBy(*key).orderBy("trade_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select(
        *key, "trade_date",
        F.lead("trade_date").over(in_order).alias("next_day"),
        *[F.sum(s).over(so_far).cast(POSITION).alias(f"{s}_position") for s in sides],
    )
    differ = F.abs(F.col("bank_position") - F.col("exchange_position")) > decimal_literal(QTY_TOLERANCE)
    days = days.withColumn("differ", differ).withColumn("run", F.count_if(~F.col("differ")).over(so_far))
    last = F.max_by(F.struct("next_day", "bank_position", "exchange_position"), "trade_date")
    runs = days.where("differ").groupBy(*key, "run").agg(F.min("trade_date").alias("first_day"), last.alias("last"))
    return runs.select(
        *key, "first_day", F.date_sub("last.next_day", 1).alias("last_day"), "last.bank_position", "last.exchange_position",
        (F.col("last.bank_position") - F.col("last.exchange_position")).cast(POSITION).alias("position_diff"),
    )


def closed_month_corrections(ledger: DataFrame, valid: DataFrame, close_day: int = 5) -> DataFrame:
    """Counterparties whose bought or sold value of a month has changed since the month was
    closed, at the start of day ``close_day`` of the next month.

    A fill's first version fixes its month, counterparty and direction; its value at the
    close is that of the last version received by then. Stored fills were known at every
    close. Versions are shuffled once, by fill."""
    versions = fill_versions(ledger, valid).select(*FILL_KEY, "ord", "counterparty", "direction", "trade_date_aest", "total_value")
    fixed = F.struct("counterparty", "direction", F.trunc("trade_date_aest", "month").alias("month"))
    first = versions.groupBy(*FILL_KEY).agg(F.min_by(fixed, "ord").alias("of"), F.max_by("total_value", "ord").alias("now"))
    close = F.date_add(F.add_months("of.month", 1), close_day - 1).cast("timestamp_ntz")
    known = (F.col("ord.src") == 0) | (F.col("ord.received_at") <= close)
    value = F.max_by("total_value", F.when(known, F.col("ord"))).alias("at_close")
    fills = versions.select(*FILL_KEY, "ord", "total_value").join(first, FILL_KEY).groupBy(*FILL_KEY, "of", "now").agg(value)

    def total(way: str, when: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("of.direction") == way, F.col(when))), F.lit(0)).cast(VALUE_SUM)

    cases = [(f"{name}_{when}", way, when) for name, way in (("bought", "BUY"), ("sold", "SELL")) for when in ("at_close", "now")]
    months = fills.groupBy(F.col("of.counterparty").alias("counterparty"), F.col("of.month").alias("month")).agg(
        *[total(way, when).alias(name) for name, way, when in cases]
    )
    changed = months.where("bought_at_close != bought_now or sold_at_close != sold_now")
    net = {when: value_gap(f"sold_{when}", f"bought_{when}") for when in ("now", "at_close")}
    return changed.withColumn("net_change", value_gap(net["now"], net["at_close"]).cast(VALUE_SUM))


def break_value_explanations(report: DataFrame, fills: DataFrame, trades: DataFrame) -> DataFrame:
    """The one or two records of one side without which a group's totals would agree.

    A record, or two together, must be worth the group's difference within the tolerances.
    Records with equal figures are counted, not repeated, and two are found by looking up
    what the first leaves over, so a group of any size is searched in proportion to it.
    ``explanations`` counts all with the fewest records; the first is named, bank fills
    before trades, then by its references."""
    gaps = report.where(F.col("recon_status").isin(QTY_MISMATCH, VALUE_MISMATCH)).select(
        *MATCH_KEY, "recon_status", F.col("quantity_diff").cast(QUANTITY).alias("dq"), F.col("value_diff").cast("decimal(30,8)").alias("dv")
    )
    bank = fills.select(
        "product", "counterparty", F.col("trade_date_aest").alias("trade_date"), "direction", F.lit("BANK").alias("side"),
        fill_ref("trade_number", "fill_sequence").alias("ref"), F.col("quantity").alias("q"), F.coalesce("total_value", F.lit(0)).alias("v"),
    )
    size = F.abs("quantity")
    exchange = trades.select(
        "product", "counterparty", exchange_trade_date("trade_date_utc").alias("trade_date"), "direction", F.lit("EXCHANGE").alias("side"),
        F.col("unique_id").alias("ref"), size.alias("q"), (F.col("trade_price") * size).alias("v"),
    )
    records = bank.unionByName(exchange).join(gaps, MATCH_KEY)
    sign = F.when(F.col("side") == "BANK", 1).otherwise(-1)
    one = [*MATCH_KEY, "recon_status", "side", "q", "v", "dq", "dv"]
    records = records.select(
        *MATCH_KEY, "recon_status", "side", "ref", F.col("q").cast(QUANTITY), F.col("v").cast("decimal(30,8)"),
        (F.col("dq") * sign).cast(QUANTITY).alias("dq"), (F.col("dv") * sign).cast("decimal(30,8)").alias("dv"),
    )
    # Equal records as one row with their number and their first two references.
    place = F.row_number().over(Window.partitionBy(*one).orderBy("ref"))
    firsts = records.withColumn("place", place).where("place <= 2").groupBy(*one).agg(F.sort_array(F.collect_list("ref")).alias("refs"))
    counts = records.groupBy(*one).agg(F.count(F.lit(1)).alias("n"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in one]
    kinds = counts.alias("a").join(firsts.alias("b"), same).select("a.*", "b.refs")

    def near(q: Column, v: Column) -> Column:
        return (F.abs(F.col("dq") - q) <= decimal_literal(QTY_TOLERANCE)) & (F.abs(F.col("dv") - v) <= decimal_literal(VALUE_TOLERANCE))

    shown = [*MATCH_KEY, "recon_status", "side"]
    single = kinds.where(near(F.col("q"), F.col("v"))).select(
        *shown, F.lit(1).alias("record_count"), F.get("refs", F.lit(0)).alias("refs"), F.col("n").alias("explanations")
    )

    def bucket(v: Column) -> Column:
        return F.floor(v * _BUCKETS).cast("decimal(30,0)")

    tolerance = decimal_literal(VALUE_TOLERANCE)
    steps = F.array(*[F.lit(k * _STEP).cast(QUANTITY) for k in (-1, 0, 1)])
    left_q, left_v = F.col("dq") - F.col("q"), F.col("dv") - F.col("v")
    asked = kinds.withColumn("at_q", F.explode(F.transform(steps, lambda s: (left_q + s).cast(QUANTITY))))
    asked = asked.withColumn("at_v", F.explode(F.array_distinct(F.array(bucket(left_v - tolerance), bucket(left_v + tolerance)))))
    other = kinds.select(
        *MATCH_KEY, "side", F.col("q").alias("at_q"), bucket(F.col("v")).alias("at_v"),
        F.col("v").alias("v2"), F.col("n").alias("n2"), F.col("refs").alias("refs2"),
    )
    mine, its = F.struct("q", "v"), F.struct(F.col("at_q").alias("q"), F.col("v2").alias("v"))
    alike = mine == its
    pairs = asked.join(other, [*MATCH_KEY, "side", "at_q", "at_v"]).where(
        near(F.col("q") + F.col("at_q"), F.col("v") + F.col("v2")) & (mine <= its) & (~alike | (F.col("n") > 1))
    )
    two = F.when(alike, F.col("refs")).otherwise(F.sort_array(F.array(F.get("refs", F.lit(0)), F.get("refs2", F.lit(0)))))
    number = F.when(alike, F.expr("n * (n - 1) div 2")).otherwise(F.col("n") * F.col("n2"))
    double = pairs.select(*shown, F.lit(2).alias("record_count"), F.array_join(two, ", ").alias("refs"), number.alias("explanations"))

    order = F.struct("record_count", "side", "refs")
    by_count = single.unionByName(double).groupBy(*MATCH_KEY, "recon_status", "record_count").agg(
        F.min(order).alias("first"), F.sum("explanations").alias("explanations")
    )
    best = by_count.groupBy(*MATCH_KEY, "recon_status").agg(F.min_by(F.struct("first", "explanations"), "record_count").alias("best"))
    return best.select(*MATCH_KEY, "recon_status", "best.first.side", "best.first.record_count", "best.first.refs", "best.explanations")


def alert_changes(report: DataFrame, history: DataFrame, load_date, threshold=100) -> DataFrame:
    """Groups that are critical now but weren't in the last load before ``load_date``
    (``NEW``), or the other way round (``CLEARED``), with their statuses and money.

    A row is critical if a side is missing or its difference reaches ``threshold``."""
    earlier = history.where(F.col("load_date") < F.lit(load_date))
    last = earlier.agg(F.max("load_date")).first()[0]
    before = earlier.where(F.col("load_date") == F.lit(last))
    critical = F.col("recon_status").contains("MISSING") | (F.abs("value_diff") >= decimal_literal(threshold))
    columns = [*MATCH_KEY, "recon_status", "value_diff"]
    both = [rows.where(critical).select(*columns, F.lit(change).alias("change")) for rows, change in ((report, "NEW"), (before, "CLEARED"))]
    groups = reduce(DataFrame.unionByName, both).groupBy(*MATCH_KEY).agg(
        F.min("change").alias("change"), F.max("change").alias("_other"),
        F.array_join(F.sort_array(F.collect_set("recon_status")), ", ").alias("recon_status"),
        F.sum(F.abs("value_diff")).cast(VALUE_SUM).alias("abs_value_diff"),
    )
    return groups.where("change = _other").drop("_other")


def similar_names(uses: DataFrame) -> DataFrame:
    """Pairs of counterparty names one or two typing errors apart, and how often each is
    used by bank and exchange. ``uses`` has ``counterparty`` and ``side``.

    Names are cleaned first. Two names within two edits become equal when up to two
    characters are left out of each, so names are joined on the hashes of all they can
    become, and the distance decides. Only distinct names are compared."""
    counts = uses.groupBy("counterparty").agg(*[F.count_if(F.col("side") == s).alias(s) for s in ("bank", "exchange")])
    names = counts.groupBy(clean_key("counterparty", empty_as_null=True).alias("name")).agg(F.sum("bank").alias("bank"), F.sum("exchange").alias("exchange"))
    names = names.where("name is not null")

    def without_one(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    once = F.array_distinct(without_one(F.col("name")))
    shorter = F.concat(F.array("name"), once, F.flatten(F.transform(once, without_one)))
    keys = names.select("name", F.explode(F.array_distinct(F.transform(shorter, lambda s: F.xxhash64(s)))).alias("key"))
    pairs = keys.withColumnRenamed("name", "name_a").join(keys.withColumnRenamed("name", "name_b"), "key").where("name_a < name_b")
    pairs = pairs.select("name_a", "name_b").distinct().withColumn("edits", F.levenshtein("name_a", "name_b")).where("edits <= 2")
    for x in ("a", "b"):
        pairs = pairs.join(names.select(F.col("name").alias(f"name_{x}"), F.col("bank").alias(f"bank_rows_{x}"), F.col("exchange").alias(f"exchange_rows_{x}")), f"name_{x}")
    return pairs.select("name_a", "name_b", "edits", *[f"{s}_rows_{x}" for x in ("a", "b") for s in ("bank", "exchange")])


def counterparty_uses(fill_rows: DataFrame, fills: DataFrame, trades: DataFrame, messages: DataFrame) -> DataFrame:
    """The counterparty of every row of both feeds and both ledgers, with its side."""
    bank = fill_rows.select(null_token("counterparty").alias("counterparty")).union(fills.select("counterparty"))
    exchange = trades.select("counterparty").union(messages.select("counterparty"))
    return bank.withColumn("side", F.lit("bank")).unionByName(exchange.withColumn("side", F.lit("exchange")))
