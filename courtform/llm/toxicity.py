"""Score document toxicity using fuzzy lexicon matching, down-weighting quoted mentions.

Training on labelled documents extends a small English seed lexicon with terms in the documents' languages,
allowlists harmless words that resemble a term, and fits a logistic regression from mentions to a score.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    avg,
    broadcast,
    col,
    collect_set,
    count,
    exp,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    sort_array,
    sqrt,
    xxhash64,
)

from courtform.llm import abuse_mentions
from courtform.llm.characters import build_char_class_table
from courtform.llm.documents import unique_column_name
from courtform.llm.fuzzy_lexicon import MAX_TERM_LENGTH, STEM_SUFFIX
from courtform.llm.tasks import make_batch_udf, lists, sanitized_text
from courtform.operators.joins import join_lookup
from courtform.storage.scratch import materialize

# Common English insults, and harmless words at edit distance 1 from them.
SEED_TERMS = (
    "asshole bastard bitch cretin dumbass idiot imbecile jackass moron scumbag stupid"
)
SEED_HARMLESS = "baron batch birch boron botch butch ditch hitch idiom maroon mormon morn pitch witch"

# Broadcast size limits for the training labels and for each of a model's two word lists.
# An oversized word list raises an error instead of being truncated.
MAX_EXAMPLES = 200_000
MAX_WORDS = 2_000_000

_STEM_LENGTH = 5
# A term needs a log-likelihood gain of at least _MIN_SIGNIFICANCE, and must rank in the top _STRONGEST in
# at least _MIN_VOTE_SHARE of its toxic documents. This excludes ordinary words in heavily duplicated toxic text.
_MIN_SIGNIFICANCE = 8
_STRONGEST = 3
_MIN_VOTE_SHARE = 0.02
_HARMLESS_SHARE = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with weights from 0 to 1 and a logistic model over ``_features``. The defaults work without training."""

    lexicon: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS.split(), 1.0)
    )
    harmless: frozenset[str] = frozenset(SEED_HARMLESS.split())
    coefficients: tuple[float, ...] = (3.0, 15.0)
    intercept: float = -4.0


def _find_mentions(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    broadcast_args = spark.sparkContext.broadcast(
        (dict(model.lexicon), model.harmless, build_char_class_table())
    )
    mentions_udf = make_batch_udf(
        spark,
        lambda: abuse_mentions.make_mention_finder(*broadcast_args.value),
        abuse_mentions.RESULT_SCHEMA,
    )
    return mentions_udf(text)


def _features(match_result: Column) -> list[Column]:
    """Return features for the total weight and the density of a text's abusive mentions."""
    total_weight = aggregate(
        match_result["mentions"], lit(0.0), lambda acc, mention: acc + mention["weight"]
    )
    return [log1p(total_weight), sqrt(total_weight / (match_result["n_words"] + 20))]


def _materialize_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Materialize a sample of labelled texts so that training scans the corpus text only once."""
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(expr("int(max(toxic) > 0) AS toxic"))
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return materialize(labelled_df.withColumn("text", sanitized_text()))


def _explode_words_and_stems(examples: DataFrame) -> DataFrame:
    """Explode each example into its distinct words and their stems, so that rare word forms pool their counts.

    A word longer than ``MAX_TERM_LENGTH`` also gets a second stem, truncated to that length.
    """
    char_classes = build_char_class_table()

    def tokenize(texts):
        _, words = abuse_mentions.split(texts, char_classes)
        return lists(
            abuse_mentions.normalize_leetspeak(words.values).cast("string"),
            words.bounds,
        )

    words = make_batch_udf(examples.sparkSession, lambda: tokenize, "array<string>")(
        col("text")
    )
    stem_exprs = (
        f"transform(filter(words, word -> length(word) > {stem_length}), word -> left(word, {stem_length}) || '{STEM_SUFFIX}')"
        for stem_length in (_STEM_LENGTH, MAX_TERM_LENGTH)
    )
    tokenized_df = examples.select(
        "doc_id", "toxic", array_distinct(words).alias("words")
    )
    return tokenized_df.selectExpr(
        "doc_id", "toxic", f"explode(concat(words, {', '.join(stem_exprs)})) AS word"
    )


def _collect_words(words: DataFrame) -> list[Row]:
    materialized_df = materialize(words)
    if (num_words := materialized_df.count()) > MAX_WORDS:
        raise ValueError(
            f"The labels teach {num_words} words, and a model's list may hold {MAX_WORDS}; use fewer examples"
        )
    return materialized_df.collect()


def _learn_terms(
    examples: DataFrame, word_counts: DataFrame, base_rate: float
) -> dict[str, float]:
    """Select the words and stems that predict toxicity, weighted by how far each raises the toxic rate towards 1."""
    gain_sql = f"""
        toxic * ln(toxic / uses / {base_rate}D)
        + (uses - toxic) * ln(greatest(1 - toxic / uses, 1e-9) / {1 - base_rate}D)"""
    candidates = (
        word_counts.filter(f"toxic / uses > {(1 + base_rate) / 2}")
        .filter(f"length(word) <= {MAX_TERM_LENGTH} OR endswith(word, '{STEM_SUFFIX}')")
        .selectExpr("word", f"struct({gain_sql} AS gain, word, toxic, uses) AS term")
        .filter(f"term.gain >= {_MIN_SIGNIFICANCE}")
    )
    top_terms = F.slice(sort_array(collect_set("term"), asc=False), 1, _STRONGEST)
    candidates_by_doc = join_lookup(
        _explode_words_and_stems(examples.filter("toxic = 1")),
        candidates,
        "word",
        "inner",
    ).groupBy("doc_id")
    selected_terms = _collect_words(
        candidates_by_doc.agg(top_terms.alias("terms"))
        .select(inline("terms"))
        .groupBy("gain", "word", "toxic", "uses")
        .count()
        .filter(f"count >= greatest(2, {_MIN_VOTE_SHARE} * toxic)")
        .selectExpr(
            "word",
            "gain",
            f"(toxic - uses * {base_rate}D) / (uses + 2) / {1 - base_rate}D",
        )
    )
    selected_terms.sort(key=lambda term: (-term.gain, term.word))
    # Drop stems with no more gain than their best full word, as they would only add false positives.
    best_word_gain_by_stem = {
        word[:_STEM_LENGTH] + STEM_SUFFIX: gain
        for word, gain, _ in selected_terms[::-1]
        if not word.endswith(STEM_SUFFIX)
    }
    return {
        word: weight
        for word, gain, weight in selected_terms
        if gain > best_word_gain_by_stem.get(word, 0)
    }


def _learn_harmless(
    word_counts: DataFrame, model: ToxicityModel, base_rate: float
) -> frozenset[str]:
    """Return an allowlist of words that fuzzy-match a lexicon term but have a low toxic rate."""
    low_toxicity_df = word_counts.filter(
        f"toxic / uses < {base_rate + _HARMLESS_SHARE * (1 - base_rate)}"
    )
    words = low_toxicity_df.filter(~col("word").endswith(STEM_SUFFIX))
    matched_term = get(
        _find_mentions(word_counts.sparkSession, model, col("word"))["mentions"], 0
    )["term"]
    return frozenset(
        row.word
        for row in _collect_words(
            words.filter(matched_term != col("word")).select("word")
        )
    )


def _calibrate(examples: DataFrame, model: ToxicityModel) -> ToxicityModel:
    features = _features(_find_mentions(examples.sparkSession, model, col("text")))
    training_df = materialize(
        examples.select(col("toxic").alias("label"), array(*features).alias("features"))
    )
    if training_df.filter("features[0] > 0").isEmpty():
        return model
    # Keep the coefficients non-negative so that more abuse never lowers the score.
    lower_bounds = Matrices.dense(1, len(features), [0.0] * len(features))
    regression = LogisticRegression(
        regParam=1e-3, maxIter=25, tol=1e-4, lowerBoundsOnCoefficients=lower_bounds
    )
    regression_model = regression.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    # Cap the intercept so that text without mentions is never classified as toxic, even with imbalanced labels.
    intercept = min(regression_model.intercept, -math.log(3))
    return replace(
        model,
        coefficients=tuple(regression_model.coefficients.toArray().tolist()),
        intercept=intercept,
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    start: ToxicityModel | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on the full text of up to ``max_examples`` documents with a ``toxic`` value of 0 or 1 in ``labels``.

    Null labels and IDs are ignored, and conflicting labels resolve to toxic. If either class is missing,
    the initial model ``start`` is returned unchanged.
    """
    model = start or ToxicityModel()
    examples = _materialize_examples(docs, labels, max_examples)
    base_rate = examples.agg(avg("toxic")).head()[0]
    if base_rate in (None, 0, 1):
        return model
    grouped_words = _explode_words_and_stems(examples).groupBy("word")
    word_counts = materialize(
        grouped_words.agg(F.sum("toxic").alias("toxic"), count("*").alias("uses"))
    )
    learned_terms = _learn_terms(examples, word_counts, base_rate)
    model = replace(
        model,
        lexicon={**model.lexicon, **learned_terms},
        harmless=model.harmless - set(learned_terms),
    )
    model = replace(
        model, harmless=model.harmless | _learn_harmless(word_counts, model, base_rate)
    )
    return _calibrate(examples, model)


def _score(match_result: Column, model: ToxicityModel) -> Column:
    """Return the logistic probability, discounted when every mention is quoted, reported or negated.

    The discount is applied after the sigmoid, so fitted coefficients cannot override it. The result is
    never lower than the score of a text with no mentions.
    """
    margin = sum(
        (
            weight * feature
            for weight, feature in zip(model.coefficients, _features(match_result))
        ),
        model.intercept,
    )
    context_factor = least(array_max(match_result["mentions"]["context"]), lit(1.0))
    return greatest(
        context_factor / (1 + exp(-margin)), lit(1 / (1 + math.exp(-model.intercept)))
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``mentions`` from the full ``text``, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score`` >= 0.5).

    Null and empty texts have no mentions and get the same baseline score as clean text. Rows are scored
    independently, so duplicates are preserved and empty input returns no rows. Other columns are
    preserved unless their name collides with an output column.
    """
    match_result = _find_mentions(docs.sparkSession, model, sanitized_text())
    toxicity_score = _score(match_result, model)
    return docs.withColumns(
        {
            "mentions": match_result["mentions"],
            "score": toxicity_score,
            "predicted": (toxicity_score >= 0.5).cast("int"),
        }
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows with a toxicity ``score`` below 0.5, preserving all columns."""
    result_col = unique_column_name(docs, "found")
    docs_with_mentions = docs.withColumn(
        result_col, _find_mentions(docs.sparkSession, model, sanitized_text())
    )
    return docs_with_mentions.filter(_score(col(result_col), model) < 0.5).drop(
        result_col
    )
