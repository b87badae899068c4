"""Client registries: raw JSON entries to the client and web-property dimensions.

Entries are kept in ``pos`` order; a later surviving entry for the same client key
replaces an earlier one.  Registries are small (one row per client), but they are
still processed as DataFrames so that they join the fact tables inside one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.functions import keys

SYNC_CLIENTS = "sync_clients"
WEB_PROPERTIES = "web_properties"

# Default per-platform warehouse datasets of a client.
DEFAULT_DATASETS = {"google": "warehouse_google_ads", "meta": "warehouse_meta",
                    "linkedin": "warehouse_linkedin"}


def unquote(c: Column) -> Column:
    """Trimmed text with one pair of matching outer quotes removed, trimmed again;
    empty means absent (null)."""
    t = keys.strip(c)
    quoted = t.rlike(r'(?s)^".*"$') | t.rlike(r"(?s)^'.*'$")
    body = F.when(quoted, F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t)
    r = keys.strip(body)
    return F.when(r != "", r)


def _parsed(entries: DataFrame, registry: str) -> DataFrame:
    v = F.try_parse_json("entry")
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    return (entries.where(F.col("registry") == registry)
            .select("registry", "pos", v.alias("v"), is_obj.alias("is_object")))


def _field(name: str) -> Column:
    return F.try_variant_get(F.col("v"), f"$.{name}", "string")


def _client_key() -> Column:
    return F.lower(keys.strip(_field("client_key")))


def _last_per_key(df: DataFrame) -> DataFrame:
    """The last entry (by pos) of each client key."""
    cols = [c for c in df.columns if c != "client_key"]
    return (df.groupBy("client_key").agg(F.max_by(F.struct(*cols), F.col("pos")).alias("e"))
            .select("client_key", "e.*"))


def _sync_candidates(entries: DataFrame) -> DataFrame:
    p = _parsed(entries, SYNC_CLIENTS)
    project = F.coalesce(unquote(_field("bq_project_id")), unquote(_field("project")))
    return p.select("registry", "pos", "is_object",
                    F.when(F.col("is_object"), _client_key()).alias("client_key"),
                    F.when(F.col("is_object"), project).alias("project"),
                    F.col("v"))


def _web_candidates(entries: DataFrame) -> DataFrame:
    p = _parsed(entries, WEB_PROPERTIES)
    project = F.coalesce(unquote(_field("bq_project_id")), unquote(_field("project")))
    dataset = F.coalesce(unquote(_field("bq_dataset_id")), unquote(_field("dataset")))
    return p.select("registry", "pos", "is_object",
                    F.when(F.col("is_object"), _client_key()).alias("client_key"),
                    F.when(F.col("is_object"), project).alias("project"),
                    F.when(F.col("is_object"), dataset).alias("dataset"),
                    F.col("v"))


def _canonical(platform: str, raw: Column) -> Column:
    c = keys.canonical_account(F.lit(platform), raw)
    return F.when(c != "", c)


def load_sync_clients(entries: DataFrame) -> DataFrame:
    """Client dimension: slug, label, project, datasets and canonical account ids."""
    c = _sync_candidates(entries).where(F.col("is_object") & F.col("project").isNotNull())
    c = c.select(
        "client_key", "pos", "project",
        F.coalesce(unquote(_field("label")), F.col("client_key")).alias("label"),
        *[F.coalesce(unquote(_field(f"bq_dataset_{p}")), F.lit(d)).alias(f"dataset_{p}")
          for p, d in DEFAULT_DATASETS.items()],
        _canonical("google", unquote(_field("google_ads_customer_id"))).alias("google_id"),
        _canonical("meta", unquote(_field("meta_account_id"))).alias("meta_id"),
        _canonical("linkedin", unquote(_field("linkedin_account_id"))).alias("linkedin_id"))
    return _last_per_key(c).select(
        "client_key", "label", "project", "dataset_google", "dataset_meta", "dataset_linkedin",
        "google_id", "meta_id", "linkedin_id")


def load_web_properties(entries: DataFrame) -> DataFrame:
    """Web-property dimension: slug, label, project, dataset and property id."""
    c = _web_candidates(entries).where(
        F.col("is_object") & F.col("project").isNotNull() & F.col("dataset").isNotNull())
    c = c.select(
        "client_key", "pos", "project", "dataset",
        F.coalesce(unquote(_field("label")), F.col("client_key")).alias("label"),
        F.coalesce(unquote(_field("account_id")),
                   F.regexp_replace(F.col("dataset"), r"^analytics_", "")).alias("account_id"))
    return _last_per_key(c).select("client_key", "label", "project", "dataset", "account_id")


def client_accounts(clients: DataFrame) -> DataFrame:
    """One row per (client, platform, canonical account id) with a non-null id."""
    return (clients.select("client_key", F.explode(F.array(
                *[F.struct(F.lit(p).alias("source"), F.col(f"{p}_id").alias("account_id"))
                  for p in ("google", "meta", "linkedin")])).alias("a"))
            .select("client_key", "a.source", "a.account_id")
            .where(F.col("account_id").isNotNull()))


def registry_validation(entries: DataFrame) -> DataFrame:
    """Every entry with its normalised client key and why it is kept or dropped."""
    sync = _sync_candidates(entries).withColumn("dataset", F.lit("-"))
    web = _web_candidates(entries)
    both = sync.unionByName(web).drop("v")
    survives = F.col("is_object") & F.col("project").isNotNull() & F.col("dataset").isNotNull()
    later = Window.partitionBy("registry", "client_key").orderBy("pos") \
                  .rowsBetween(1, Window.unboundedFollowing)
    later_survivor = F.max(F.when(survives, F.lit(1))).over(later)
    outcome = (F.when(~F.col("is_object"), "not_object")
               .when(F.col("project").isNull(), "no_project")
               .when(F.col("dataset").isNull(), "no_dataset")
               .when(later_survivor.isNotNull(), "overridden")
               .otherwise("kept"))
    return both.select("pos", "registry", "client_key", outcome.alias("outcome"))


# --- independent SQL (DuckDB), used to test the loaders above -----------------------------

def _unq_sql(expr: str) -> str:
    trimmed = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    unquoted = f"regexp_replace({trimmed}, '^\"(.*)\"$|^''(.*)''$', '\\1\\2')"
    return f"nullif(regexp_replace({unquoted}, '^\\s+|\\s+$', '', 'g'), '')"


def _field_sql(name: str) -> str:
    return f"json_extract_string(j, '$.{name}')"


_ENTRIES_SQL = """
e AS (
  SELECT pos, entry::JSON AS j FROM registry_entries
  WHERE registry = '{registry}' AND json_valid(entry) AND json_type(entry::JSON) = 'OBJECT')"""

LOAD_SYNC_CLIENTS_SQL = f"""
WITH {_ENTRIES_SQL.format(registry=SYNC_CLIENTS)},
f AS (
  SELECT pos, lower(regexp_replace({_field_sql('client_key')}, '^\\s+|\\s+$', '', 'g')) AS client_key,
         coalesce({_unq_sql(_field_sql('bq_project_id'))}, {_unq_sql(_field_sql('project'))}) AS project, j
  FROM e),
k AS (
  SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY pos DESC) AS rn
  FROM f WHERE project IS NOT NULL)
SELECT client_key, coalesce({_unq_sql(_field_sql('label'))}, client_key) AS label, project,
       coalesce({_unq_sql(_field_sql('bq_dataset_google'))}, 'warehouse_google_ads') AS dataset_google,
       coalesce({_unq_sql(_field_sql('bq_dataset_meta'))}, 'warehouse_meta') AS dataset_meta,
       coalesce({_unq_sql(_field_sql('bq_dataset_linkedin'))}, 'warehouse_linkedin') AS dataset_linkedin,
       nullif(regexp_replace({_unq_sql(_field_sql('google_ads_customer_id'))}, '[-\\s]', '', 'g'), '') AS google_id,
       nullif(string_split(regexp_replace({_unq_sql(_field_sql('meta_account_id'))}, '^act_', '', 'i'), ':')[-1], '')
         AS meta_id,
       nullif(string_split({_unq_sql(_field_sql('linkedin_account_id'))}, ':')[-1], '') AS linkedin_id
FROM k WHERE rn = 1
"""

LOAD_WEB_PROPERTIES_SQL = f"""
WITH {_ENTRIES_SQL.format(registry=WEB_PROPERTIES)},
f AS (
  SELECT pos, lower(regexp_replace({_field_sql('client_key')}, '^\\s+|\\s+$', '', 'g')) AS client_key,
         coalesce({_unq_sql(_field_sql('bq_project_id'))}, {_unq_sql(_field_sql('project'))}) AS project,
         coalesce({_unq_sql(_field_sql('bq_dataset_id'))}, {_unq_sql(_field_sql('dataset'))}) AS dataset, j
  FROM e),
k AS (
  SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY pos DESC) AS rn
  FROM f WHERE project IS NOT NULL AND dataset IS NOT NULL)
SELECT client_key, coalesce({_unq_sql(_field_sql('label'))}, client_key) AS label, project, dataset,
       coalesce({_unq_sql(_field_sql('account_id'))}, regexp_replace(dataset, '^analytics_', '')) AS account_id
FROM k WHERE rn = 1
"""


def _registry_validation_sql() -> str:
    def one(registry: str, needs_dataset: bool) -> str:
        dataset = (f"coalesce({_unq_sql(_field_sql('bq_dataset_id'))}, {_unq_sql(_field_sql('dataset'))})"
                   if needs_dataset else "'-'")
        return f"""
  SELECT registry, pos, is_obj,
         CASE WHEN is_obj THEN lower(regexp_replace({_field_sql('client_key')}, '^\\s+|\\s+$', '', 'g')) END AS client_key,
         CASE WHEN is_obj THEN coalesce({_unq_sql(_field_sql('bq_project_id'))}, {_unq_sql(_field_sql('project'))}) END
           AS project,
         CASE WHEN is_obj THEN {dataset} END AS dataset
  FROM (SELECT registry, pos, coalesce(json_valid(entry) AND json_type(entry::JSON) = 'OBJECT', false) AS is_obj,
               CASE WHEN json_valid(entry) THEN entry::JSON END AS j
        FROM registry_entries WHERE registry = '{registry}')"""
    return f"""
WITH c AS ({one(SYNC_CLIENTS, False)} UNION ALL {one(WEB_PROPERTIES, True)}),
s AS (SELECT *, is_obj AND project IS NOT NULL AND dataset IS NOT NULL AS survives FROM c)
SELECT pos, registry, client_key,
       CASE WHEN NOT is_obj THEN 'not_object' WHEN project IS NULL THEN 'no_project'
            WHEN dataset IS NULL THEN 'no_dataset'
            WHEN EXISTS (SELECT 1 FROM s s2 WHERE s2.registry = s.registry AND s2.client_key = s.client_key
                                              AND s2.pos > s.pos AND s2.survives) THEN 'overridden'
            ELSE 'kept' END AS outcome
FROM s
"""


REGISTRY_VALIDATION_SQL = _registry_validation_sql()
