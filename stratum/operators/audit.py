"""Data-quality audit: compare staged rows with the operational store.

Field rules
    Each rule pairs every staged row with every ODS row whose match keys
    (trimmed, lower-cased) are equal -- a key held by *n* staged and *m* ODS
    rows yields *n*m* pairs, as the load's audit contract defines -- and emits
    one finding per pair on which it fires. A rule whose condition is NULL does
    not fire. "Differs" compares text ignoring case.

    Rules are declared as data (:class:`FieldRule`). The audit joins each
    entity's staged and ODS rows once and evaluates all of that entity's rules
    on the joined pair in one projection; findings are produced with a single
    ``explode`` of the fired rules, so 13 rules cost 4 joins, not 13. Keys with
    very many pairs are joined tile by tile (see :func:`audit_pairs`).

Referential rules
    A staged transaction whose customer (or product) key matches no ODS key is
    a CRITICAL ``REFERENTIAL_MISMATCH``; NULL and '' never match. The distinct
    unmatched keys are found first by joining the two *distinct key sets*, which
    is small and skew-free; the transactions are then filtered against that
    set with a size-checked broadcast (or a salted shuffle join when the set is
    large), so the big table is never shuffled by a hot key.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.entities import ENTITIES
from stratum.functions import (
    EMAIL,
    differs,
    digit_value,
    is_digits,
    is_missing,
    is_number,
    match_key,
    money_cents,
    trim_spaces,
)
from stratum.operators.staging import run_time
from stratum.plans.joins import (
    MAX_BROADCAST_ROWS,
    MAX_PLAIN_PAIRS,
    TILE_ROWS,
    bounded,
    heavy_pairs,
    materialize_counted,
    salted_join,
    split_by_keys,
    tiled_join,
)
from stratum.sources.schemas import FINDING_COLUMNS

PROCESS_NAME = "STAGING_TO_ODS"
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")

Expr = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class FieldRule:
    """One field-level audit rule.

    ``fires(s, o)`` decides on a pair of staged value ``s`` and ODS value ``o``;
    ``labels`` lists ``(condition, issue_type, severity)`` tried in order, the
    last entry having condition ``None`` (the fallback).
    """

    entity: str
    field: str
    fires: Expr
    labels: tuple[tuple[Expr | None, str, str], ...]
    cleaned: Callable[[Column], Column] = field(default=lambda o: o.cast("string"))
    title: str = ""  # rule name when it is not audit_<entity>_<field>

    @property
    def name(self) -> str:
        return self.title or f"audit_{self.entity[:-1]}_{self.field}"

    def issue_and_severity(self, s: Column, o: Column) -> tuple[Column, Column]:
        issue = sev = None
        for cond, it, sv in self.labels:
            if cond is None:
                issue = F.lit(it) if issue is None else issue.otherwise(F.lit(it))
                sev = F.lit(sv) if sev is None else sev.otherwise(F.lit(sv))
                break
            c = cond(s, o)
            issue = F.when(c, F.lit(it)) if issue is None else issue.when(c, F.lit(it))
            sev = F.when(c, F.lit(sv)) if sev is None else sev.when(c, F.lit(sv))
        return issue, sev


def _missing(s: Column, o: Column) -> Column:
    return is_missing(s)


def _not_digits(s: Column, o: Column) -> Column:
    return ~is_digits(s)


def _not_number(s: Column, o: Column) -> Column:
    return ~is_number(s)


def _age_fires(s: Column, o: Column) -> Column:
    v = digit_value(s)
    return is_missing(s) | ~is_digits(s) | (v == 0) | (v > 100) | differs(s, o)


def _place_fires(default: str) -> Expr:
    def fires(s: Column, o: Column) -> Column:
        return differs(
            F.coalesce(F.upper(trim_spaces(s)), F.lit(default)),
            F.coalesce(trim_spaces(o), F.lit(default)),
        )

    return fires


def _money_text(o: Column) -> Column:
    return o.cast("decimal(10,2)").cast("string")


def _money_fires(s: Column, o: Column) -> Column:
    return is_missing(s) | ~is_number(s) | (money_cents(s) == 0) | differs(s, _money_text(o))


def _quantity_fires(s: Column, o: Column) -> Column:
    return (
        is_missing(s)
        | ~is_digits(s)
        | (digit_value(s) == 0)
        | differs(s, o.cast("bigint").cast("string"))
    )


def _text_changed(s: Column, o: Column) -> Column:
    return is_missing(s) | differs(s, o)


def _gender_fires(s: Column, o: Column) -> Column:
    staged = F.upper(trim_spaces(s))
    return ~F.upper(trim_spaces(F.coalesce(s, F.lit("")))).isin("MALE", "FEMALE", "OTHER") | differs(
        staged, F.upper(trim_spaces(o))
    )


def _email_fires(s: Column, o: Column) -> Column:
    staged = F.lower(trim_spaces(s))
    return ~staged.rlike(EMAIL) | differs(staged, F.lower(trim_spaces(o)))


def _defaulted_place(s: Column, o: Column) -> Column:
    return is_missing(s)


# The field rules of the audit, in the order they are recorded.
FIELD_RULES: tuple[FieldRule, ...] = (
    FieldRule(
        "customers",
        "age",
        _age_fires,
        (
            (_missing, "MissingValue", "HIGH"),
            (_not_digits, "InvalidFormat", "HIGH"),
            (lambda s, o: digit_value(s) == 0, "OutOfRangeLow", "HIGH"),
            (lambda s, o: digit_value(s) > 100, "OutOfRangeHigh", "HIGH"),
            (None, "Standardized", "LOW"),
        ),
    ),
    FieldRule("customers", "gender", _gender_fires, ((None, "StandardizedValue", "LOW"),)),
    FieldRule(
        "customers",
        "city",
        _place_fires("UNKNOWN"),
        ((_defaulted_place, "DefaultedValue", "MEDIUM"), (None, "StandardizedCase", "LOW")),
    ),
    FieldRule(
        "customers",
        "state",
        _place_fires("UNKNOWN"),
        ((_defaulted_place, "DefaultedValue", "MEDIUM"), (None, "StandardizedCase", "LOW")),
    ),
    FieldRule(
        "customers", "registration_date", _text_changed, ((None, "DefaultedValue", "MEDIUM"),)
    ),
    FieldRule(
        "products",
        "price",
        _money_fires,
        ((_missing, "DefaultedValue", "HIGH"), (None, "InvalidNumber", "HIGH")),
        cleaned=_money_text,
    ),
    FieldRule("products", "category", _place_fires("GENERAL"), ((None, "StandardizedCase", "LOW"),)),
    FieldRule("products", "brand", _place_fires("GENERIC"), ((None, "StandardizedCase", "LOW"),)),
    FieldRule(
        "transactions",
        "quantity",
        _quantity_fires,
        (
            (_missing, "MissingValue", "HIGH"),
            (_not_digits, "InvalidNumber", "HIGH"),
            (None, "Standardized", "LOW"),
        ),
        cleaned=lambda o: o.cast("bigint").cast("string"),
    ),
    FieldRule(
        "transactions",
        "unit_price",
        _money_fires,
        (
            (_missing, "MissingValue", "HIGH"),
            (_not_number, "InvalidNumber", "HIGH"),
            (None, "Standardized", "LOW"),
        ),
        cleaned=_money_text,
    ),
    FieldRule(
        "transactions",
        "transaction_date",
        _text_changed,
        ((None, "DefaultedValue", "MEDIUM"),),
        title="audit_transaction_date",
    ),
    FieldRule("suppliers", "email", _email_fires, ((None, "InvalidEmail", "MEDIUM"),)),
    FieldRule("suppliers", "city", _place_fires("UNKNOWN"), ((None, "StandardizedCase", "LOW"),)),
)

RULES_BY_NAME = {r.name: r for r in FIELD_RULES}


def _finding_struct(rule: FieldRule, s: Column, o: Column) -> Column:
    issue, sev = rule.issue_and_severity(s, o)
    return F.struct(
        F.lit(rule.field).alias("field_name"),
        issue.alias("issue_type"),
        s.alias("original_value"),
        rule.cleaned(o).alias("cleaned_value"),
        sev.alias("severity_level"),
    )


def _finding_columns(run_id: str, entity: str) -> list[Column]:
    return [
        F.lit(run_id).alias("audit_run_id"),
        F.lit(entity).alias("table_name"),
        F.col("record_id"),
        F.col("f.field_name").alias("field_name"),
        F.col("f.issue_type").alias("issue_type"),
        F.col("f.original_value").alias("original_value"),
        F.col("f.cleaned_value").alias("cleaned_value"),
        F.col("f.severity_level").alias("severity_level"),
        F.lit(PROCESS_NAME).alias("process_name"),
    ]


def _fired(rules: list[FieldRule]) -> Column:
    """Array of finding structs of the rules that fire on a joined pair."""
    return F.filter(
        F.array(
            *[
                F.when(
                    r.fires(F.col(f"s_{r.field}"), F.col(f"o_{r.field}")),
                    _finding_struct(r, F.col(f"s_{r.field}"), F.col(f"o_{r.field}")),
                )
                for r in rules
            ]
        ),
        lambda x: x.isNotNull(),
    )


def audit_pairs(
    staged: DataFrame,
    ods: DataFrame,
    rules: list[FieldRule],
    run_id: str,
    max_plain_pairs: int = MAX_PLAIN_PAIRS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Findings of field ``rules`` of one entity over its staged/ODS pairs.

    Most keys take a plain equi-join. Keys with more than ``max_plain_pairs`` pairs are
    joined tile by tile: equal rows are compared once, and a finding is repeated for the
    rows it stands for only after the tiles have been spread over the tasks.
    """
    entity = ENTITIES[rules[0].entity]
    fields = sorted({r.field for r in rules})
    s = staged.select(
        match_key(entity.key).alias("_k"),
        trim_spaces(entity.key).alias("record_id"),
        *[F.col(f).alias(f"s_{f}") for f in fields],
    )
    o = ods.select(match_key(entity.key).alias("_k"), *[F.col(f).alias(f"o_{f}") for f in fields])
    heavy, n_heavy, n_pairs = heavy_pairs(s, o, "_k", max_plain_pairs)
    fired = F.explode(_fired(rules)).alias("f")
    if n_heavy == 0:
        return s.join(o, "_k", "inner").select("record_id", fired).select(*_finding_columns(run_id, entity.name))
    s_heavy, s_light = split_by_keys(s, heavy, n_heavy, "_k")
    o_heavy, o_light = split_by_keys(o, heavy, n_heavy, "_k")
    light = s_light.join(o_light, "_k", "inner").select("record_id", fired)
    found = tiled_join(s_heavy, o_heavy, "_k", heavy, n_pairs, tile_rows).select("record_id", fired, "_left", "_right")
    # One side after the other: no array is longer than a tile.
    per_staged = found.select("record_id", "f", "_right", F.explode(F.sequence(F.lit(1), F.col("_left"))).alias("_s"))
    each = per_staged.select("record_id", "f", F.explode(F.sequence(F.lit(1), F.col("_right"))).alias("_o"))
    return light.unionByName(each.drop("_o")).select(*_finding_columns(run_id, entity.name))


def audit_field(staged: DataFrame, ods: DataFrame, rule_name: str, run_id: str) -> DataFrame:
    """Findings of one named field rule, e.g. ``audit_customer_age``."""
    return audit_pairs(staged, ods, [RULES_BY_NAME[rule_name]], run_id)


@dataclass(frozen=True)
class Reference:
    """A column of the transactions that names a row of another entity."""

    field: str
    not_found: str


CUSTOMER = Reference("customer_id", "NOT_FOUND_IN_ODS_CUSTOMERS")
PRODUCT = Reference("product_id", "NOT_FOUND_IN_ODS_PRODUCTS")


def unknown_references(
    staged_tx: DataFrame,
    known: dict[Reference, DataFrame],
    run_id: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Findings for staged transactions whose references match no key of their ODS table.

    ``known`` maps each reference to the ODS rows it may name. The transactions are read
    twice, however many references are checked: once for the distinct keys they use, and
    once to flag those with an unknown or blank key.
    """
    refs = list(known)
    used = [F.struct(F.lit(r.field).alias("field"), match_key(r.field).alias("_k")) for r in refs]
    used_keys = staged_tx.select(F.inline(F.array(*used))).where("_k != ''").distinct()
    keys = [ods.select(F.lit(r.field).alias("field"), match_key(r.field).alias("_k")) for r, ods in known.items()]
    unknown, fits = bounded(used_keys.join(reduce(DataFrame.unionByName, keys), ["field", "_k"], "left_anti"), max_broadcast_rows)

    rows = staged_tx.select("id", "transaction_id", *[r.field for r in refs])
    for r in refs:
        of_field = unknown.where(F.col("field") == r.field).select("_k", F.lit(True).alias(f"_no_{r.field}"))
        keyed = rows.withColumn("_k", match_key(r.field))
        if fits:
            rows = keyed.join(F.broadcast(of_field), "_k", "left")
        else:
            rows = salted_join(keyed, of_field, "_k", "left", salt_from=["id"])
        blank = F.coalesce(F.col("_k") == "", F.lit(True))
        rows = rows.withColumn(f"_no_{r.field}", blank | F.coalesce(f"_no_{r.field}", F.lit(False))).drop("_k")
    flags = [
        F.when(
            F.col(f"_no_{r.field}"),
            F.struct(
                F.lit(r.field).alias("field_name"),
                F.lit("REFERENTIAL_MISMATCH").alias("issue_type"),
                F.col(r.field).alias("original_value"),
                F.lit(r.not_found).alias("cleaned_value"),
                F.lit("CRITICAL").alias("severity_level"),
            ),
        )
        for r in refs
    ]
    found = rows.select(trim_spaces("transaction_id").alias("record_id"), F.explode(F.array_compact(F.array(*flags))).alias("f"))
    return found.select(*_finding_columns(run_id, "transactions"))


def audit_orphan_customers(staged_tx: DataFrame, ods_customers: DataFrame, run_id: str) -> DataFrame:
    return unknown_references(staged_tx, {CUSTOMER: ods_customers}, run_id)


def audit_orphan_products(staged_tx: DataFrame, ods_products: DataFrame, run_id: str) -> DataFrame:
    return unknown_references(staged_tx, {PRODUCT: ods_products}, run_id)


def audit_changes(
    staged: dict[str, DataFrame],
    ods: dict[str, DataFrame],
    new_staged: dict[str, DataFrame],
    new_ods: dict[str, DataFrame],
    earlier: DataFrame,
    run_id: str,
    as_of: datetime,
) -> DataFrame:
    """What :func:`audit_all` finds after rows were added, from an earlier run's findings.

    ``staged`` and ``ods`` hold all rows, ``new_staged`` and ``new_ods`` those that the
    ``earlier`` findings do not cover. New rows change only the pairs of their own keys, and
    new customers and products only settle references to them: these parts are found
    again, and all other findings are taken over.
    """
    mismatch = F.col("issue_type") == "REFERENTIAL_MISMATCH"
    taken = [c for c in FINDING_COLUMNS if c != "audit_run_id"]
    parts = []
    for name, entity in ENTITIES.items():
        keys = new_staged[name].select(match_key(entity.key).alias("_k"))
        keys = keys.unionByName(new_ods[name].select(match_key(entity.key).alias("_k"))).where("_k is not null")
        touched, n = materialize_counted(keys.distinct())
        rules = [r for r in FIELD_RULES if r.entity == name]
        again = [
            split_by_keys(df.withColumn("_k", match_key(entity.key)), touched, n, "_k")[0].drop("_k")
            for df in (staged[name], ods[name])
        ]
        parts.append(audit_pairs(*again, rules, run_id))
        of_rules = earlier.where((F.col("table_name") == name) & ~mismatch).withColumn("_k", match_key("record_id"))
        parts.append(split_by_keys(of_rules, touched, n, "_k")[1].select(F.lit(run_id).alias("audit_run_id"), *taken))
    parts.append(unknown_references(new_staged["transactions"], {CUSTOMER: ods["customers"], PRODUCT: ods["products"]}, run_id))
    for ref, name in ((CUSTOMER, "customers"), (PRODUCT, "products")):
        arrived, n = materialize_counted(new_ods[name].select(match_key(ref.field).alias("_k")).where("_k != ''").distinct())
        open_refs = earlier.where(mismatch & (F.col("field_name") == ref.field)).withColumn("_k", match_key("original_value"))
        parts.append(split_by_keys(open_refs, arrived, n, "_k")[1].select(F.lit(run_id).alias("audit_run_id"), *taken))
    return _stamped(parts, as_of)


def audit_all(
    staged: dict[str, DataFrame], ods: dict[str, DataFrame], run_id: str, as_of: datetime
) -> DataFrame:
    """Every finding of one audit run, duplicates kept, stamped with ``as_of``."""
    parts = []
    for name in ENTITIES:
        rules = [r for r in FIELD_RULES if r.entity == name]
        parts.append(audit_pairs(staged[name], ods[name], rules, run_id))
    parts.append(unknown_references(staged["transactions"], {CUSTOMER: ods["customers"], PRODUCT: ods["products"]}, run_id))
    return _stamped(parts, as_of)


def _stamped(parts: list[DataFrame], as_of: datetime) -> DataFrame:
    columns = [c for c in FINDING_COLUMNS if c != "process_name"]
    found = reduce(DataFrame.unionByName, [p.select(*FINDING_COLUMNS) for p in parts])
    return found.select(*columns, run_time(as_of).alias("audit_timestamp"), "process_name")
