"""The fourteen quality rules, the reason list and the accepted/rejected split.

Rules are evaluated on every line, so one line can collect several reasons.
"Earlier" means a smaller ordering column (``line_id`` for a feed).  The two
duplicate rules need the first line of each key; that is a grouped minimum
(partially aggregated before the shuffle, so a key that holds a large share of
all lines costs one row per map task).  Keys and positions alone are compared
with those first lines; the few repeats found are then joined to the full lines
by position, so a line's texts are shuffled once and no task receives a whole
hot group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import PRICE_DECIMAL, round_to_cents, whole_long
from orderlens.functions.text import trim_blank
from orderlens.schema import CONTENT_COLUMNS, REQUIRED_COLUMNS, SUPPORTED_STATUSES

# Reason codes in the order they are listed on a line.
RULES = (
    "duplicate_row",
    "missing_order_id",
    "duplicate_order_id",
    "invalid_order_date",
    "missing_customer_id",
    "missing_product_id",
    "missing_product_name",
    "missing_category",
    "missing_country",
    "invalid_quantity_type",
    "non_positive_quantity",
    "invalid_unit_price_type",
    "negative_unit_price",
    "unsupported_status",
)

# Rules that depend only on the line itself, not on earlier lines.
REPEAT_RULES = ("duplicate_row", "duplicate_order_id")
LINE_RULES = tuple(r for r in RULES if r not in REPEAT_RULES)

ACCEPTED_COLUMNS = (
    "line_id",
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "country",
    "status",
    "sales_channel",
    "note",
)


def line_rule_flags(supported_statuses: Sequence[str] = SUPPORTED_STATUSES) -> dict[str, Column]:
    """The twelve rules that look at one normalized line, each never null."""
    q = F.col("quantity")
    p = F.col("unit_price")
    status = F.col("status")
    flags = {
        "missing_order_id": F.col("order_id").isNull(),
        "invalid_order_date": F.col("order_date").isNull(),
        "missing_customer_id": F.col("customer_id").isNull(),
        "missing_product_id": F.col("product_id").isNull(),
        "missing_product_name": F.col("product_name").isNull(),
        "missing_category": F.col("category").isNull(),
        "missing_country": F.col("country").isNull(),
        "invalid_quantity_type": whole_long(q).isNull(),
        "non_positive_quantity": q.isNotNull() & (q <= 0),
        "invalid_unit_price_type": round_to_cents(p).isNull(),
        "negative_unit_price": p.isNotNull() & (p < 0),
        "unsupported_status": status.isNull() | ~status.isin(*supported_statuses),
    }
    return {name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()}


def passes_line_rules(supported_statuses: Sequence[str] = SUPPORTED_STATUSES) -> Column:
    """True for a line that breaks none of the twelve single-line rules.

    One CASE rather than twelve conditions: the optimizer derives constraints
    from every separate condition of a filter and restates each of them for
    every column computed later, which takes minutes on long plans.
    """
    broken = list(line_rule_flags(supported_statuses).values())
    return reduce(lambda case, flag: case.when(flag, F.lit(False)), broken[1:], F.when(broken[0], F.lit(False))).otherwise(F.lit(True))


def with_values_once(lines: DataFrame) -> DataFrame:
    """``lines`` with its order columns held as finished values.

    Spark moves a filter on computed columns below their projection and then
    computes every value again for each condition.  It doesn't move filters
    below a generator, so values that pass through one are computed once.
    """
    others = [c for c in lines.columns if c not in REQUIRED_COLUMNS]
    return lines.select(*others, F.inline(F.array(F.struct(*REQUIRED_COLUMNS))))


def content_digest(raw: Column) -> Column:
    """SHA-256 of a line's raw content; lines share it when all twelve values are equal, nulls included.

    Each value is led by its length, so no two contents are written alike.
    """
    values = [raw.getField(name) for name in CONTENT_COLUMNS]
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.coalesce(F.sha2(F.concat(*written).cast("binary"), 256), F.lit(""))


def half_digest(digest: Column) -> Column:
    """The first half of a ``content_digest``, as bytes."""
    return F.coalesce(F.substring(F.unhex(digest), 1, 16), F.lit(b""))


def id_key(order_id: Column, order: Column) -> Column:
    """The order id as a join key; lines without one get a key of their own, so they never meet in one task."""
    return F.coalesce(F.concat(F.lit("i"), order_id), F.concat(F.lit("-"), order.cast("string")), F.lit(""))


def hash_joined(lines: DataFrame, few: DataFrame, on: Sequence[str]) -> DataFrame:
    """``lines`` left-joined with ``few``, which holds each key once; only ``few`` is held in memory and no line is sorted."""
    return lines.join(few.hint("shuffle_hash"), list(on), "left")


def first_of_repeats(lines: DataFrame, key: Column, name: str, scope: Sequence[str], order: str) -> DataFrame:
    """The first line of every key that several lines share: scope, ``_<name>`` and ``<name>_line``."""
    keyed = lines.groupBy(*scope, key.alias(f"_{name}"))
    return keyed.agg(F.min(order).alias(f"{name}_line"), F.count("*").alias("_n")).where("_n > 1").drop("_n")


def tag_lines(
    lines: DataFrame,
    supported_statuses: Sequence[str] = SUPPORTED_STATUSES,
    scope: Sequence[str] = (),
    order: str = "line_id",
) -> DataFrame:
    """Normalized lines with one boolean column per rule, ``reasons`` and ``accepted``.

    ``lines`` comes from ``normalize_lines``.  ``scope`` limits the duplicate
    rules to lines sharing those columns (for example ``file_name`` when every
    file is its own input).  The single-line rules are decided before the lines
    meet the repeated keys, so a caller that only reads verdicts moves no text.
    They travel as one number, a bit per rule.
    """
    mark = F.xxhash64("raw").alias("_mark")  # tells lines apart whose position is not unique
    flags = line_rule_flags(supported_statuses)
    bits = [F.when(flag, F.lit(1 << i)).otherwise(F.lit(0)) for i, flag in enumerate(flags.values())]
    flagged = with_values_once(lines.select("*", mark)).select("*", reduce(lambda x, y: x.bitwiseOR(y), bits).alias("_broken"))
    keyed = lines.select("*", mark, half_digest(content_digest(F.col("raw"))).alias("_row"))
    joined = with_repeats(flagged, keyed, scope, order)
    joined = joined.select("*", *[(F.col("_broken").bitwiseAND(F.lit(1 << i)) != 0).alias(r) for i, r in enumerate(flags)])
    return with_verdicts(joined, lines.columns)


def with_repeats(flagged: DataFrame, keyed: DataFrame, scope: Sequence[str] = (), order: str = "line_id") -> DataFrame:
    """``flagged`` with a column per repeat rule, sought among ``keyed``, the same lines with the columns that ``repeats`` reads."""
    joined = hash_joined(flagged, repeats(keyed, scope, order), [*scope, order, "_mark"])
    return joined.select(*flagged.columns, *[F.coalesce(f"_{r}", F.lit(False)).alias(r) for r in REPEAT_RULES])


def repeats(lines: DataFrame, scope: Sequence[str], order: str) -> DataFrame:
    """Lines that repeat an earlier line's id or content: scope, position, ``_mark`` and a flag per rule.

    Lines of equal content have the same order id or none, so contents are
    compared only among lines whose id is missing or repeated.  Contents are told
    apart by ``_row``, half of their digest, and by ``_mark``, so both readers of
    the suspects need the same columns and share one shuffle.  Lines without a
    position repeat nothing; left to the joins, their filter would reach one of
    the two readers only.
    """
    lines = lines.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in (*scope, order)]))
    o, key = F.col(order), id_key(F.col("order_id"), F.col(order))
    ids = first_of_repeats(lines.where("order_id is not null"), key, "id", scope, order)
    keyed = lines.select(*scope, order, "_mark", key.alias("_id"), F.col("order_id").isNull().alias("_no_id"), "_row")
    suspects = hash_joined(keyed, ids, [*scope, "_id"]).where(F.col("_no_id") | F.col("id_line").isNotNull())
    copies = first_of_repeats(suspects, F.col("_row"), "row", [*scope, "_mark"], order)
    later = {"duplicate_row": o > F.col("row_line"), "duplicate_order_id": o > F.col("id_line")}
    flags = [F.coalesce(flag, F.lit(False)).alias(f"_{rule}") for rule, flag in later.items()]
    found = suspects.join(copies, [*scope, "_mark", "_row"], "left").select(*scope, order, "_mark", *flags)
    return found.where("_duplicate_row or _duplicate_order_id").distinct()


def with_verdicts(flagged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns``, every rule's verdict, ``reasons`` and ``accepted``."""
    reasons = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]))
    return flagged.select(*columns, *RULES).withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def rule_flags(tagged: DataFrame) -> DataFrame:
    """``line_id`` and the fourteen rule verdicts."""
    return tagged.select("line_id", *RULES)


def rejection_reasons(tagged: DataFrame) -> DataFrame:
    """``line_id``, the ordered reason codes and the accepted verdict."""
    return tagged.select("line_id", "reasons", "accepted")


def typed_orders(lines: DataFrame) -> DataFrame:
    """Final typing of accepted lines: whole quantity, price rounded to cents."""
    return lines.withColumn("quantity", whole_long(F.col("quantity"))).withColumn(
        "unit_price", round_to_cents(F.col("unit_price")).cast(PRICE_DECIMAL)
    )


def accepted_lines(tagged: DataFrame) -> DataFrame:
    """Lines breaking no rule, fully typed, all columns kept."""
    return typed_orders(tagged.where(F.col("accepted")))


def accepted_only(
    lines: DataFrame,
    supported_statuses: Sequence[str] = SUPPORTED_STATUSES,
    scope: Sequence[str] = (),
    order: str = "line_id",
) -> DataFrame:
    """The accepted lines of ``lines``, fully typed, without judging the rejected ones.

    An exact repeat always has a missing or a repeated order id, so acceptance
    depends on the single-line rules and on the first line of each id alone.
    Only ids and positions are grouped, and valid lines join the repeated ids
    with just the columns that the caller uses, already in their final types.
    """
    firsts = first_of_repeats(lines.where("order_id is not null"), F.col("order_id"), "id", scope, order)
    valid = typed_orders(with_values_once(lines).where(passes_line_rules(supported_statuses)))
    joined = hash_joined(valid, firsts.withColumnRenamed("_id", "order_id"), [*scope, "order_id"])
    placed = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in (*scope, order)])
    chosen = joined.where(placed & (F.coalesce("id_line", order) == F.col(order)))
    return chosen.drop("id_line")


def accepted_orders(tagged: DataFrame) -> DataFrame:
    """The accepted orders with the published columns."""
    return accepted_lines(tagged).select(*ACCEPTED_COLUMNS)


def rejected_orders(tagged: DataFrame) -> DataFrame:
    """Quarantined lines: normalized values, source position and joined reasons."""
    return tagged.where(~F.col("accepted")).select(
        "line_id",
        "file_name",
        "line_no",
        *CONTENT_COLUMNS,
        F.array_join("reasons", ";").alias("rejection_reasons"),
    )


def first_valid_accepted(
    lines: DataFrame,
    supported_statuses: Sequence[str] = SUPPORTED_STATUSES,
    scope: Sequence[str] = (),
    order: str = "line_id",
) -> DataFrame:
    """Accept under the first-valid rule.

    A line is a candidate when it breaks none of the twelve single-line
    rules; each order id goes to its earliest candidate, so an invalid
    earlier line no longer blocks a later valid one.
    """
    candidates = with_values_once(lines).where(passes_line_rules(supported_statuses))
    firsts = candidates.groupBy(*scope, "order_id").agg(F.min(order).alias("_first"))
    chosen = candidates.join(firsts, [*scope, "order_id"]).where(F.col(order) == F.col("_first"))
    return typed_orders(chosen.drop("_first"))


def record_counts(tagged: DataFrame) -> DataFrame:
    """One row: all lines, accepted lines and rejected lines."""
    return tagged.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("accepted")).alias("valid_records"),
        F.count_if(~F.col("accepted")).alias("invalid_records"),
    )


def issue_counts(tagged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lines breaking each rule; rules nobody breaks are absent.

    Counted as fourteen conditional counts per group (no explode), then
    turned into rows.
    """
    by = list(by)
    counts = tagged.groupBy(*by).agg(*[F.count_if(F.col(r)).alias(r) for r in RULES])
    stacked = counts.select(
        *by,
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("lines")) for r in RULES])
        ).alias("hit"),
    )
    return stacked.select(*by, "hit.reason", "hit.lines").where(F.col("lines") > 0)


def quality_rates(tagged: DataFrame) -> DataFrame:
    """Record counts with acceptance and rejection rates, half up to four places."""
    from orderlens.functions.numbers import rate_half_up

    counts = record_counts(tagged)
    return counts.select(
        "*",
        rate_half_up(F.col("valid_records"), F.col("total_records")).alias("acceptance_rate"),
        rate_half_up(F.col("invalid_records"), F.col("total_records")).alias("rejection_rate"),
    )
