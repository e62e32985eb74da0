"""Building, publishing, storing and checking the models as one run.

* :func:`publish_views` puts the twelve staging and intermediate models into
  the catalog as views: nothing is stored, and every session that reads one
  computes it from the raw tables current at that moment.
* :func:`write_marts` stores the five marts, each fully replacing its previous
  version; ``fct_reviews`` is built from the *stored* ``fct_orders``.
* :func:`model_build_run` does both, and :func:`nightly_refresh` loads the raw
  CSV exports first and evaluates every declared assertion afterwards.
* :func:`build_with_quarantine` builds the marts although some raw rows cannot
  be typed, and stores those rows with the reason.

Every stored table is written as a new immutable version (see
:mod:`marketlens.plans.storage`), so a rerun after a stop at any point leaves
exactly the same current marts, without partial or doubled rows, and nothing
is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import marts, quality, quarantine
from marketlens.plans import views
from marketlens.plans.models import INTERMEDIATE_NAMES, MART_NAMES, STAGING_NAMES, Models
from marketlens.plans.storage import store_table, table_path
from marketlens.session import COMPACT, materialize, shared_dir
from marketlens.sources.csv_load import latest_raw_load, raw_csv_load
from marketlens.sources.tables import RawTables


def _counts(frames: dict[str, DataFrame], name_col: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias(name_col), "rows") for n, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_mart(df: DataFrame, target: str) -> DataFrame:
    """Store one mart at ``target`` as a new version that replaces the previous one for readers."""
    return store_table(df, target)


def publish_views(spark: SparkSession, location: str) -> DataFrame:
    """Publish the staging and intermediate models as catalog views named after them.

    Returns one row per view name with the row count seen when the view is read.
    """
    names = views.publish(spark, views.stored_source(location))
    return _counts({model: spark.table(name) for model, name in names.items()}, "view_name")


def checkpoint_enriched(spark: SparkSession, models: Models) -> Models:
    """Materialize ``int_orders_enriched`` once in shared storage; three models and the
    order fact read it, and the cut lineage keeps later plans short."""
    models.use("int_orders_enriched", materialize(models.int_orders_enriched, "int_orders_enriched", **COMPACT))
    return models


def write_marts(spark: SparkSession, location: str, target: str | None = None, models: Models | None = None) -> dict[str, DataFrame]:
    """Store the five marts under ``target`` (default: the warehouse folder for ``location``).

    Each is written as a new version that replaces the previous one for readers.
    Returns the stored tables, read back.
    """
    shared_dir(spark)  # fails early without a shared checkpoint folder
    models = models or Models(spark, location)
    stored: dict[str, DataFrame] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        stored[name] = write_mart(df, table_path(spark, location, "marts", name, target))
        return stored[name]

    fct = store("fct_orders", models.fct_orders)
    store("fct_reviews", marts.fct_reviews(models.stg_order_reviews, fct))
    store("dim_customers", models.dim_customers)
    store("dim_sellers", models.dim_sellers)
    store("dim_products", models.dim_products)
    return stored


def write_marts_report(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Store the marts and report each one's stored row count."""
    return _counts(write_marts(spark, location, target), "mart_name")


def require_typed(spark: SparkSession, raw) -> None:
    """Fail on raw values that don't fit their staged columns, also where no mart reads them: one job over all tables."""
    found = quarantine.bad_values(quarantine.bad_rows(raw, quarantine.typed_columns(spark))).collect()  # one row per column at most
    if found:
        listed = ", ".join(f"{r.table_name}.{r.column_name} ({r.bad_rows} rows)" for r in sorted(found))
        raise ValueError(f"raw values that cannot be typed: {listed}; build_with_quarantine sets such rows aside")


def model_build_run(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Full build: publish the staging and intermediate models, store the five marts.

    Returns one row per mart with its stored row count.  A raw value that cannot be typed fails the build
    before anything is published or stored.
    """
    require_typed(spark, RawTables(spark, location))
    views.publish(spark, views.stored_source(location))
    models = checkpoint_enriched(spark, Models(spark, location))
    stored = write_marts(spark, location, target, models)
    return _counts({n: stored[n] for n in MART_NAMES}, "mart_name")


def build_with_quarantine(spark: SparkSession, raw, target: str) -> DataFrame:
    """Store the five marts from the raw rows that can be typed, and the other rows as ``<target>/quarantine/rows``.

    ``raw`` gives each raw table by its name.  A row with a bad value is left out
    whole, also where no mart reads the column.  A rerun replaces the marts and the
    quarantine.  Returns ``table_name, column_name, bad_rows``.
    """
    types = quarantine.typed_columns(spark)
    aside = store_table(quarantine.bad_rows(raw, types), f"{target.rstrip('/')}/quarantine/rows")
    good = {table: quarantine.good_rows(raw[table], kinds) for table, kinds in types.items()}
    write_marts(spark, target, target, checkpoint_enriched(spark, Models(spark, raw=good)))
    return quarantine.bad_values(aside)


def built_models(spark: SparkSession, location: str, target: str | None = None, store_marts: bool = True) -> Models:
    """Models with ``int_orders_enriched`` checkpointed and, optionally, the marts stored and read back."""
    models = checkpoint_enriched(spark, Models(spark, location))
    if store_marts:
        for name, df in write_marts(spark, location, target, models).items():
            models.use(name, df)
    return models


def quality_report(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Evaluate all declared assertions over freshly built models."""
    return quality.evaluate_rules(built_models(spark, location, target).model, quality.ALL_RULES)


def staging_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Evaluate only the staging assertions; nothing downstream is built."""
    return quality.evaluate_rules(Models(spark, location).model, quality.STAGING_RULES)


def marts_quality_report(spark: SparkSession, location: str, target: str | None = None, stored: str | None = None) -> DataFrame:
    """Evaluate only the mart assertions, after storing the marts, or on those that an earlier build stored in ``stored``."""
    if stored is not None:
        return quality.evaluate_rules(Models(spark, location, stored=stored).model, quality.MART_RULES)
    return quality.evaluate_rules(built_models(spark, location, target).model, quality.MART_RULES)


def model_quality_check(spark: SparkSession, location: str, model: str = "stg_order_reviews") -> DataFrame:
    """Evaluate the assertions declared on one model; only that model is built."""
    models = Models(spark, location)
    if model in MART_NAMES:
        models = built_models(spark, location)
    elif model in INTERMEDIATE_NAMES:
        models = checkpoint_enriched(spark, models)
    return quality.evaluate_rules(models.model, quality.rules_for([model]))


def nightly_refresh(spark: SparkSession, csv_location: str, raw_root: str, target: str | None = None) -> DataFrame:
    """Load the CSV exports, rebuild every model and mart, then report every assertion.

    Failed assertions are reported, never raised, and the marts stay written.
    """
    raw_csv_load(spark, csv_location, raw_root)  # writes the raw tables before returning
    raw_location = latest_raw_load(spark, raw_root)
    require_typed(spark, RawTables(spark, raw_location))
    models = built_models(spark, raw_location, target)
    views.publish(spark, views.stored_source(raw_location))
    return quality.evaluate_rules(models.model, quality.ALL_RULES)
