"""CMS taxonomy import: page slugs, page-term edges and term labels.

The four CMS tables can be read from the CMS database over JDBC, split into
parallel range reads on their numeric keys, or from exported tables. The import
rebuilds three dimension tables and replaces the previous ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions.joins import broadcast_if_small
from topicpulse.operators.taxonomy import page_term_edges, post_slugs, term_labels
from topicpulse.sources.snapshots import SnapshotStore
from topicpulse.sources.tables import POST_TERM_LINKS, POSTS, TERM_NAMES, TERM_TAXONOMY

DIMENSION_SCHEMAS = {
    "page_slugs": "slug string, page_id bigint",
    "page_terms": "page_id bigint, term_id bigint",
    "terms": "term_id bigint, term string, taxonomy string",
}

# CMS table per input, with the numeric column used to split parallel reads.
CMS_TABLES = {
    "posts": ("wp_po_plugins", "post_id", POSTS),
    "post_term_links": ("wp_term_relationships", "object_id", POST_TERM_LINKS),
    "term_taxonomy": ("wp_term_taxonomy", "term_taxonomy_id", TERM_TAXONOMY),
    "term_names": ("wp_terms", "term_id", TERM_NAMES),
}


def read_cms_jdbc(spark: SparkSession, url: str, properties: dict, name: str, num_partitions: int = 8,
                  table: str | None = None) -> DataFrame:
    """Read one CMS table over JDBC as parallel range scans on its numeric key,
    cast to the declared schema. ``table`` replaces the usual table name, which
    differs between sites and plugins."""
    usual, key, schema = CMS_TABLES[name]
    table = table or usual
    whole = spark.read.jdbc(url, table, properties=properties)
    cols = {c.lower(): c for c in whole.columns}
    quoted = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(cols[key])
    # The database finds the bounds, so the key column does not pass through one connection.
    bounds = f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}) key_bounds"
    lo, hi = spark.read.jdbc(url, bounds, properties=properties).first()
    if lo is None:
        df = whole
    else:
        df = spark.read.jdbc(url, table, column=cols[key], lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=num_partitions, properties=properties)
    return df.select(*[F.col(cols[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def taxonomy_dimensions(posts: DataFrame, links: DataFrame, term_taxonomy: DataFrame,
                        term_names: DataFrame) -> dict[str, DataFrame]:
    """The three dimensions: ``page_slugs (slug, page_id)``, ``page_terms
    (page_id, term_id)`` and ``terms (term_id, term, taxonomy)``."""
    slugs = post_slugs(posts).where(F.col("slug").isNotNull()).select("slug", F.col("post_id").alias("page_id"))
    return {
        "page_slugs": slugs,
        "page_terms": page_term_edges(links),
        "terms": term_labels(term_taxonomy, term_names),
    }


def load_dimension(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current version of one imported dimension (empty if never imported)."""
    from pyspark.sql.types import _parse_datatype_string

    return SnapshotStore(spark, out_dir).load(name, _parse_datatype_string(DIMENSION_SCHEMAS[name]))[0]


def import_taxonomy(posts: DataFrame, links: DataFrame, term_taxonomy: DataFrame, term_names: DataFrame,
                    out_dir: str | None = None) -> DataFrame:
    """Rebuild the dimensions (replacing the current ones under ``out_dir`` when
    given) and return ``(page_id, term_id, slug, term, taxonomy)`` per distinct
    page-term edge.

    Each rebuilt dimension is saved as a new version that becomes the current
    one (see ``load_dimension``); earlier versions are left in place, never
    deleted. Text is kept exactly as stored; ``term_id`` is the term-taxonomy id.
    """
    dims = taxonomy_dimensions(posts, links, term_taxonomy, term_names)
    spark = posts.sparkSession
    if out_dir is not None:
        store = SnapshotStore(spark, out_dir)
        for name, df in dims.items():
            store.save(name, df)
        dims = {name: store.load(name, df.schema)[0] for name, df in dims.items()}
    edges = dims["page_terms"]
    slugs = post_slugs(posts).select(F.col("post_id").alias("page_id"), "slug")
    return (
        edges.join(slugs, "page_id", "left")
        .join(broadcast_if_small(dims["terms"]), "term_id", "left")
        .select("page_id", "term_id", "slug", "term", "taxonomy")
    )


def import_taxonomy_from_jdbc(spark: SparkSession, url: str, properties: dict, out_dir: str,
                              num_partitions: int = 8) -> DataFrame:
    """Read the four CMS tables over JDBC and rebuild the dimensions under ``out_dir``."""
    tables = {name: read_cms_jdbc(spark, url, properties, name, num_partitions) for name in CMS_TABLES}
    return import_taxonomy(tables["posts"], tables["post_term_links"], tables["term_taxonomy"],
                           tables["term_names"], out_dir)
