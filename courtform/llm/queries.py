"""Queries that run the corpus operators with default settings on the full tables in a data directory."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    posexplode,
    posexplode_outer,
    size,
    try_add,
    try_multiply,
    try_sum,
    zip_with,
)

from courtform.llm import (
    boilerplate,
    bpe,
    decontamination,
    embedding_dedup,
    fixity,
    language_id,
    licenses,
    secret_scan,
    simhash,
    toxicity,
    url_filter,
    warc,
    whitening,
)
from courtform.llm.documents import fold_id
from courtform.llm.url_filter import ALLOW, BLOCK, UrlRule
from courtform.llm.vocabulary import read_vocabulary
from courtform.session import configure
from courtform.sources.input_tables import input_path
from courtform.storage.scratch import materialize

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Embeddings are quantized to this many steps per unit, so duplicates that differ by rounding error compare equal.
GRID_STEPS = 256


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` or ``conversations``."""
    return configure(spark).read.parquet(input_path(data_dir, table))


def _is_language_holdout() -> Column:
    return fold_id(3).eqNullSafe(1)


def _is_toxicity_holdout() -> Column:
    return fold_id(5).eqNullSafe(0)


def leaked_secrets(
    spark: SparkSession, data_dir: str, labeled_candidates: DataFrame
) -> DataFrame:
    """Detect credentials in all documents with a forest trained on ``labeled_candidates`` (boolean ``is_secret`` label)."""
    docs = load(spark, data_dir, "documents")
    return secret_scan.scan_secrets(
        docs,
        secret_scan.fit(labeled_candidates, secret_scan.build_corpus_dictionary(docs)),
    )


def replica_damage(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Find corrupt records and unreadable files in crawl replicas. ``replicas`` maps each name to its directory."""
    return fixity.locate_damage(
        fixity.build_merkle_trees(warc.record_digests(spark, replicas)), list(replicas)
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, returning each document's text and removed line count."""
    cleaned = boilerplate.remove_boilerplate(load(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of matches at cosine similarity 0.9 or higher, and its near-duplicate group."""
    return embedding_dedup.find_near_duplicate_vectors(
        load(spark, data_dir, "embeddings")
    )


def license_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the license notices in each document."""
    return licenses.scan_licenses(load(spark, data_dir, "documents"))


def document_languages(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained on the two thirds that are not ``held_out``."""
    docs = load(spark, data_dir, "documents")
    model = language_id.fit(
        docs.filter(~_is_language_holdout()), read_vocabulary(vocabulary)
    )
    predictions = language_id.identify_language(docs, model)
    return predictions.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    return simhash.find_near_duplicates(load(spark, data_dir, "documents"))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``data_dir``, excluding the 20% holdout set."""
    return toxicity.fit(
        docs,
        load(docs.sparkSession, data_dir, "labels").filter(~_is_toxicity_holdout()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was ``held_out`` from training."""
    docs = load(spark, data_dir, "documents")
    scored = toxicity.score(docs, train_toxicity_model(docs, data_dir))
    held_out = _is_toxicity_holdout().alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", "predicted", size("mentions").alias("n_mentions")
    )


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    encoded = bpe.round_trip(
        load(spark, data_dir, "documents"), read_vocabulary(vocabulary)
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents contaminated by a benchmark item, with the item, match position and similarity."""
    return decontamination.find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, other_pages: DataFrame | None = None
) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to its host's links. ``other_pages`` extends the link graph."""
    pages = load(spark, data_dir, "pages")
    crawl = (
        pages
        if other_pages is None
        else pages.select("url", "html").unionByName(other_pages.select("url", "html"))
    )
    hosts = url_filter.classify_hosts(crawl, URL_RULES)
    return url_filter.classify_urls(
        pages.select("page_id", "url"), URL_RULES, hosts
    ).drop("url")


def _scaled_squared_deviation(points: DataFrame, n_points: int) -> Column:
    """Return a quantized ``point``'s squared distance from the mean of ``points``, times ``n_points**2``, as decimal(38)."""
    dimension_sums = (
        points.select(posexplode("point")).groupBy("pos").agg(try_sum("col"))
    )
    sums = [total for _, total in sorted(dimension_sums.collect())]

    def to_decimal(value: Column | int) -> Column:
        return (value if isinstance(value, Column) else lit(str(value))).try_cast(
            "decimal(38)"
        )

    def dot_with_point(other: Column) -> Column:
        return to_decimal(
            aggregate(
                zip_with("point", other, try_multiply), lit(0).cast("long"), try_add
            )
        )

    if None in sums:
        return to_decimal(lit(None))
    squared_term = try_multiply(to_decimal(n_points**2), dot_with_point(col("point")))
    cross_term = try_multiply(
        to_decimal(-2 * n_points), dot_with_point(lit(sums).cast("array<long>"))
    )
    return try_add(
        try_add(squared_term, cross_term), to_decimal(sum(total**2 for total in sums))
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 4
) -> DataFrame:
    """Return each valid vector's whitened coordinate per leading ``component``, fitted on distinct quantized points.

    ``n`` is the number of those points, ``explained`` is the component's explained variance ratio, and
    ``identity_error`` validates the overall fit. ``deviation`` is an exact outlier score: the vector's squared
    distance from their mean, times n squared. It is null on 64-bit overflow; use ``wide_deviation`` in that case.
    """
    vectors = load(spark, data_dir, "embeddings").filter(
        whitening.is_valid_vector(col("embedding"))
    )
    dimension = vectors.agg(F.max(size("embedding"))).first()[0] or 0
    quantize_sql = f"transform(embedding, entry -> floor({GRID_STEPS} * double(entry)))"
    quantized = vectors.selectExpr(
        "vec_id",
        f"{quantize_sql} || array_repeat(0L, {dimension} - size(embedding)) AS point",
    )
    points = materialize(quantized.select("point").distinct())
    model = whitening.fit(points, "point", n_components)
    variance_ratios = lit((model.variances / model.total_variance).tolist()).cast(
        "array<double>"
    )
    with_deviation = quantized.withColumn(
        "wide_deviation", _scaled_squared_deviation(points, model.count)
    )
    coordinates = whitening.whiten(with_deviation, model, "point").select(
        "*", posexplode_outer("whitened")
    )
    return coordinates.filter(lit(len(model.variances) > 0)).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        col("wide_deviation").try_cast("long").alias("deviation"),
        col("col").alias("whitened"),
        variance_ratios[col("pos")].alias("explained"),
        lit(whitening.identity_error(points, model, "point")).alias("identity_error"),
        "wide_deviation",
    )
