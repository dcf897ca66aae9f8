"""Data checks: each returns its violations; no rows (or zero) means pass.

The declared rules are plain Python data below. :func:`data_tests` evaluates
all 32 of them into one result table; :func:`staging_tests` and
:func:`mart_tests` split them the way a build runs them (sources first, the
mart after it is written).

Scale notes: foreign-key checks over invoices reduce the rows to one per distinct key
with a map-side combined count before any shuffle or join, so a large account
neither skews the join nor inflates the shuffle; repeated violating rows are
re-expanded from the counts only at the end. Uniqueness checks expect a value of its own
on nearly every row, so they deal the rows out to tasks of bounded size before counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accrual.operators.spreading import spread, task_count
from accrual.session import stored

#: Primary key of each staged model.
UNIQUE_KEYS = [
    ("stg_invoices", "invoice_id"),
    ("stg_customers", "customer_id"),
    ("stg_products", "product_id"),
    ("stg_subscriptions", "subscription_id"),
    ("stg_schools", "school_id"),
]

#: Declared not-null columns of the staged models (the mart's four follow).
NOT_NULL_STAGED = [
    ("stg_invoices", "invoice_id"),
    ("stg_invoices", "amount_usd"),
    ("stg_invoices", "billing_start_date"),
    ("stg_invoices", "billing_end_date"),
    ("stg_invoices", "customer_id"),
    ("stg_invoices", "subscription_id"),
    ("stg_invoices", "product_id"),
    ("stg_customers", "customer_id"),
    ("stg_customers", "country"),
    ("stg_products", "product_id"),
    ("stg_subscriptions", "subscription_id"),
    ("stg_subscriptions", "school_id"),
    ("stg_schools", "school_id"),
]
NOT_NULL_MART = [("mart_mrr_by_use_case", c) for c in ("month", "use_case", "country", "mrr_usd")]

#: Declared foreign keys: (child model, column, parent model, parent column).
RELATIONSHIPS = [
    ("stg_invoices", "customer_id", "stg_customers", "customer_id"),
    ("stg_invoices", "subscription_id", "stg_subscriptions", "subscription_id"),
    ("stg_invoices", "product_id", "stg_products", "product_id"),
    ("stg_subscriptions", "school_id", "stg_schools", "school_id"),
]

#: Accepted values of the enumerated columns.
ACCEPTED_VALUES = [
    ("stg_customers", "default_billing_method", ["credit_card", "debit_card", "wire"]),
    ("stg_products", "billing_frequency", ["monthly", "quarterly", "annual"]),
    ("stg_subscriptions", "status", ["active", "cancelled"]),
    ("stg_schools", "use_case", ["b2b_course_sellers", "b2c_course_sellers", "customer_training",
                                 "corporate_training", "government_ngos"]),
]

RECONCILE_TOLERANCE = "0.10"

_RESULT = T.StructType([
    T.StructField("test_name", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_unique(df: DataFrame, column: str | list[str], model: str) -> DataFrame:
    """Values of ``column``, or of several columns together, seen on more than one row.

    Rows where one of the columns is NULL are left out. Several names and values are
    joined with ``", "``.
    """
    columns = [column] if isinstance(column, str) else column
    keys = df.select(*columns).dropna(subset=columns)
    return (spread(keys, *columns, tasks=task_count(df)).groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1)
            .select(F.lit(model).alias("model"), F.lit(", ".join(columns)).alias("column_name"),
                    F.concat_ws(", ", *(F.col(c).cast("string") for c in columns)).alias("unique_field"),
                    "n_records"))


def check_unique_keys(staged: dict[str, DataFrame]) -> DataFrame:
    return _union([check_unique(staged[m], c, m) for m, c in UNIQUE_KEYS])


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` where ``column`` is NULL (a not-null check's violations)."""
    return df.where(F.col(column).isNull())


def null_counts(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """``model, column_name, null_rows`` for each column, from one scan of ``df``."""
    sums = df.agg(*[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(c) for c in columns])
    return sums.select(F.explode(F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                 F.coalesce(F.col(c), F.lit(0)).cast("long").alias("null_rows"))
        for c in columns])).alias("r")).select("r.*")


def _grouped(pairs: list[tuple[str, str]]) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for model, column in pairs:
        out.setdefault(model, []).append(column)
    return out


def check_not_null(staged: dict[str, DataFrame], mart: DataFrame | None) -> DataFrame:
    """NULL counts of the declared columns (17 rows with the mart)."""
    frames = [null_counts(staged[m], m, cols) for m, cols in _grouped(NOT_NULL_STAGED).items()]
    if mart is not None:
        frames.append(null_counts(mart, "mart_mrr_by_use_case", [c for _, c in NOT_NULL_MART]))
    return _union(frames)


def check_accepted_values(staged: dict[str, DataFrame]) -> DataFrame:
    """One row per column and distinct value outside its list; NULL passes."""
    frames = []
    for model, column, values in ACCEPTED_VALUES:
        frames.append(
            staged[model].where(~F.col(column).isin(values)).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.col(column).alias("value_field"), "n_records"))
    return _union(frames)


def check_relationship(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                       model: str) -> DataFrame:
    """One row per child row whose non-NULL key has no parent row."""
    parents = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    orphans = child.select(column).where(F.col(column).isNotNull()).join(parents, column, "left_anti")
    return orphans.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                          F.col(column).alias("from_field"))


def check_relationships(staged: dict[str, DataFrame]) -> DataFrame:
    return _union([check_relationship(staged[c], col, staged[p], pcol, c)
                   for c, col, p, pcol in RELATIONSHIPS])


def check_amortization_reconciles(amortized: DataFrame, raw: DataFrame,
                                  tolerance: str = RECONCILE_TOLERANCE,
                                  strict: bool = False) -> DataFrame:
    """Groups whose amortized and raw totals differ by ``tolerance`` or more.

    Starts from the amortized groups and matches raw totals by plain equality,
    so NULL groups and groups present on one side only pass. ``strict=True``
    closes those gaps (see :func:`check_reconciles_strict`).
    """
    if strict:
        return check_reconciles_strict(amortized, raw, tolerance)
    a, r = amortized.alias("a"), raw.alias("r")
    cond = (F.col("a.use_case") == F.col("r.use_case")) & (F.col("a.country") == F.col("r.country"))
    diff = F.abs(F.col("a.amortized_amount") - F.col("r.raw_amount")).cast("decimal(38,2)")
    return (a.join(r, cond, "left")
            .select(F.col("a.use_case").alias("use_case"), F.col("a.country").alias("country"),
                    F.col("a.amortized_amount").alias("amortized_amount"),
                    F.col("r.raw_amount").alias("raw_amount"), diff.alias("diff"))
            .where(F.col("diff") >= F.lit(tolerance).cast("decimal(38,2)")))


def check_reconciles_strict(amortized: DataFrame, raw: DataFrame,
                            tolerance: str = RECONCILE_TOLERANCE) -> DataFrame:
    """Every group, NULL and one-sided groups included, off by ``tolerance`` or more.

    A full outer join with NULL-safe keys; a missing or NULL total counts as 0.
    """
    a = amortized.withColumn("_a", F.lit(True)).alias("a")
    r = raw.withColumn("_r", F.lit(True)).alias("r")
    cond = (F.col("a.use_case").eqNullSafe(F.col("r.use_case"))
            & F.col("a.country").eqNullSafe(F.col("r.country")))
    zero = F.lit(0).cast("decimal(38,2)")
    am = F.coalesce(F.col("a.amortized_amount"), zero).cast("decimal(38,2)")
    rw = F.coalesce(F.col("r.raw_amount"), zero).cast("decimal(38,2)")
    joined = a.join(r, cond, "full_outer")
    use_case = F.when(F.col("a._a").isNotNull(), F.col("a.use_case")).otherwise(F.col("r.use_case"))
    country = F.when(F.col("a._a").isNotNull(), F.col("a.country")).otherwise(F.col("r.country"))
    return (joined.select(use_case.alias("use_case"), country.alias("country"),
                          am.alias("amortized_amount"), rw.alias("raw_amount"))
            .withColumn("diff", F.abs(F.col("amortized_amount") - F.col("raw_amount"))
                        .cast("decimal(38,2)"))
            .where(F.col("diff") >= F.lit(tolerance).cast("decimal(38,2)")))


def check_mart_grain_unique(mart: DataFrame) -> DataFrame:
    """(month, use case, country) combinations on more than one mart row."""
    return (mart.groupBy("month", "use_case", "country")
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def _definitions(spark, rows: list[tuple[str, str, str | None]]) -> DataFrame:
    schema = "test_name string, model string, column_name string"
    return spark.createDataFrame(rows, schema)


def _counted(test_name: F.Column, failures: DataFrame) -> DataFrame:
    """Name a frame of violations and count its rows."""
    return failures.agg(F.count(F.lit(1)).alias("failures")).select(
        test_name.alias("test_name"), "failures")


def staging_test_names() -> list[tuple[str, str, str | None]]:
    names = [(f"unique__{m}__{c}", m, c) for m, c in UNIQUE_KEYS]
    names += [(f"not_null__{m}__{c}", m, c) for m, c in NOT_NULL_STAGED]
    names += [(f"relationships__{m}__{c}", m, c) for m, c, _, _ in RELATIONSHIPS]
    names += [(f"accepted_values__{m}__{c}", m, c) for m, c, _ in ACCEPTED_VALUES]
    names.append(("assert_invoice_date_within_billing_period", "stg_invoices", None))
    return names


def _evaluate(definitions: DataFrame, results: list[DataFrame]) -> DataFrame:
    """Attach failure counts to test definitions; a test without violations has 0.

    Each kind of check is computed once for all its columns (one aggregate per
    table, one grouped count per key check) and the per-test counts are joined
    to the small definitions table.
    """
    counts = _union(results).groupBy("test_name").agg(F.sum("failures").alias("failures"))
    return (definitions.join(F.broadcast(counts), "test_name", "left")
            .select("test_name", "model", "column_name",
                    F.coalesce("failures", F.lit(0)).cast("long").alias("failures"))
            .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")))


def _name(kind: str) -> F.Column:
    return F.concat(F.lit(f"{kind}__"), F.col("model"), F.lit("__"), F.col("column_name"))


def _failures(row: DataFrame, tests: list[str]) -> DataFrame:
    """``test_name, failures`` from a frame with one row and a column per test."""
    return row.select(F.explode(F.array(*(
        F.struct(F.lit(name).alias("test_name"), F.coalesce(F.col(name), F.lit(0)).cast("long").alias("failures"))
        for name in tests))).alias("r")).select("r.*")


def _row_checks(staged: dict[str, DataFrame]) -> list[DataFrame]:
    """Not-null failures of the tables around the invoices, in one pass over each."""
    out = []
    for model, columns in _grouped(NOT_NULL_STAGED).items():
        if model != "stg_invoices":
            tests = {f"not_null__{model}__{c}": F.count_if(F.col(c).isNull()) for c in columns}
            out.append(_failures(staged[model].agg(*(n.alias(name) for name, n in tests.items())), list(tests)))
    return out


def _invoice_groups(invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All other checks on single invoices, and the rows ``_n`` per combination of foreign keys.

    One pass counts the failures per combination. The combinations are stored, so that no check
    on them reads the invoices again.
    """
    issued = F.col("invoice_date")
    failing = {f"not_null__stg_invoices__{c}": F.col(c).isNull()
               for model, c in NOT_NULL_STAGED if model == "stg_invoices"}
    failing["assert_invoice_date_within_billing_period"] = (
        (issued < F.col("billing_start_date")) | (issued > F.col("billing_end_date")))
    keys = [column for child, column, _, _ in RELATIONSHIPS if child == "stg_invoices"]
    groups = stored(invoices.groupBy(*keys).agg(
        F.count("*").alias("_n"), *(F.count_if(rule).alias(name) for name, rule in failing.items())), "checks")
    return _failures(groups.agg(*(F.sum(name).alias(name) for name in failing)), list(failing)), groups.select(*keys, "_n")


def _relationship_checks(staged: dict[str, DataFrame], invoice_keys: DataFrame) -> list[DataFrame]:
    """Orphan-key counts. Each foreign key is checked from the distinct combinations of
    a child's keys with their row counts; ``invoice_keys`` has those of the invoices."""
    out = []
    by_child: dict[str, list[tuple[str, str, str]]] = {}
    for child, column, parent, pcol in RELATIONSHIPS:
        by_child.setdefault(child, []).append((column, parent, pcol))
    for child, rels in by_child.items():
        columns = [c for c, _, _ in rels]
        combos = invoice_keys if child == "stg_invoices" else (
            staged[child].groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")))
        for column, parent, pcol in rels:
            keys = (combos.where(F.col(column).isNotNull()).groupBy(column)
                    .agg(F.sum("_n").alias("_n")))
            parents = staged[parent].select(F.col(pcol).alias(column)).where(F.col(column).isNotNull())
            out.append(keys.join(parents, column, "left_anti")
                       .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("failures"))
                       .select(F.lit(f"relationships__{child}__{column}").alias("test_name"),
                               "failures"))
    return out


def staging_tests(staged: dict[str, DataFrame]) -> DataFrame:
    """The 27 tests that read only staged models, one result row each.

    The invoices are read twice: once by ``invoice_id`` and once by their foreign keys.
    """
    invoices = staged["stg_invoices"]
    spark = invoices.sparkSession
    of_invoices, invoice_keys = _invoice_groups(invoices)
    unique = (check_unique_keys(staged).groupBy("model", "column_name")
              .agg(F.count(F.lit(1)).cast("long").alias("failures"))
              .select(_name("unique").alias("test_name"), "failures"))
    accepted = (check_accepted_values(staged).groupBy("model", "column_name")
                .agg(F.count(F.lit(1)).cast("long").alias("failures"))
                .select(_name("accepted_values").alias("test_name"), "failures"))
    results = [unique, accepted, of_invoices, *_row_checks(staged),
               *_relationship_checks(staged, invoice_keys)]
    return _evaluate(_definitions(spark, staging_test_names()), results)


def mart_tests(mart: DataFrame, raw: DataFrame) -> DataFrame:
    """The 5 tests that read the mart: four not-null checks and reconciliation."""
    from accrual.operators.marts import amortized_totals

    nulls = null_counts(mart, "mart_mrr_by_use_case", [c for _, c in NOT_NULL_MART]).select(
        _name("not_null").alias("test_name"), F.col("null_rows").cast("long").alias("failures"))
    rec = _counted(F.lit("assert_amortization_reconciles"),
                   check_amortization_reconciles(amortized_totals(mart), raw))
    return _evaluate(_definitions(mart.sparkSession, mart_test_names()), [nulls, rec])


def data_tests(staged: dict[str, DataFrame], mart: DataFrame, raw: DataFrame) -> DataFrame:
    """All 32 declared tests: ``test_name, model, column_name, failures, status``."""
    return staging_tests(staged).unionByName(mart_tests(mart, raw))


def skipped_tests(names: list[tuple[str, str, str | None]], spark) -> DataFrame:
    """Result rows for tests that were not run."""
    rows = [(n, m, c, None, "skipped") for n, m, c in names]
    return spark.createDataFrame(rows, _RESULT)


def mart_test_names() -> list[tuple[str, str, str | None]]:
    names = [(f"not_null__{m}__{c}", m, c) for m, c in NOT_NULL_MART]
    names.append(("assert_amortization_reconciles", "mart_mrr_by_use_case", None))
    return names


#: Declared grain of the stored tables.
GRAINS = {"int_invoice_amortized": ["month", "invoice_id"],
          "mart_mrr_by_use_case": ["month", "use_case", "country"]}


def repeated_combinations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Combinations of ``columns`` on more than one row, with ``n_records``; NULL equals NULL."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records")).where("n_records > 1")


def check_unique_combinations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the slice table and the mart that repeat their declared grain."""
    slices = "int_invoice_amortized"  # nearly every slice is a combination of its own
    tables = tables | {slices: spread(tables[slices].select(*GRAINS[slices]), *GRAINS[slices])}
    found = [repeated_combinations(tables[model], grain).withColumn("model", F.lit(model))
             for model, grain in GRAINS.items()]
    return found[0].unionByName(found[1], allowMissingColumns=True).select(
        "model", "month", "invoice_id", "use_case", "country", "n_records")
