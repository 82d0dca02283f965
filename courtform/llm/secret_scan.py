"""Detect secrets in text, using a random forest to filter false positives. No Python runs on the executors.

High-recall regexes extract candidates. A random forest trained on labelled findings then scores each
candidate by its length, character class transitions, dictionary word coverage, document path and
surrounding tokens.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    split,
    transform,
    unhex,
    xxhash64,
)

from courtform.functions.arrays import once
from courtform.llm.documents import (
    document_key,
    unique_column_name,
    join_document_result,
)
from courtform.llm.scans import prefix_scan_sql
from courtform.models.summaries import without_summary
from courtform.operators.joins import join_lookup
from courtform.storage.scratch import materialize

# Maximum number of labelled findings used for training.
MAX_EXAMPLES = 20_000

_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_URL_USER_PATTERN = r"://[^\s:/@]*+:"
_ASSIGNMENT_PATTERN = r"""[=:](?!//)[=>]*+[ \t]*+["'`]?"""
_PEM_LABEL_PATTERN = "[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
# Matches a private key, a URL password, any assigned value, or a run of 20 or more token characters.
_CANDIDATE_PATTERN = "|".join(
    [
        rf"-----BEGIN {_PEM_LABEL_PATTERN}(?:[A-Za-z0-9+/=\s]++-----END {_PEM_LABEL_PATTERN})?",
        rf"{_URL_USER_PATTERN}[^\s/@]++(?=@)",
        rf"""{_ASSIGNMENT_PATTERN}(?!-----BEGIN )[^\s"'`,;]++""",
        rf"{_TOKEN_CHAR_PATTERN}(?<!{_TOKEN_CHAR_PATTERN}{{2}}){_TOKEN_CHAR_PATTERN}{{19,}}+(?:\.{_TOKEN_CHAR_PATTERN}{{8,}}+)*+={{0,2}}",
    ]
)
_PREFIX_PATTERN = f"^(?:{_URL_USER_PATTERN}|{_ASSIGNMENT_PATTERN})?"
# Documented prefixes of AWS, GitHub, GitLab, Slack, Stripe and Google keys, JWTs and PEM files.
_KNOWN_FORMAT_PATTERN = r"^(A[KS]IA[A-Z0-9]{16}$|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|eyJ|-----BEGIN)"

_CONTEXT_WINDOW = 3
_CONTEXT_TOKEN_PATTERN = r"\p{L}++|[=:@]"
_CONTEXT_WINDOW_PATTERN = (
    rf"^(?:[^\p{{L}}=:@]*+(?:{_CONTEXT_TOKEN_PATTERN})){{0,{_CONTEXT_WINDOW}}}"
)
# Context tokens are hashed into this many features, so no token is out of vocabulary.
_NUM_CONTEXT_FEATURES = 512
_WORD_LENGTH_RANGE = (3, 12)
_NUMERIC_FEATURES = [
    "length",
    "class_changes",
    "small_steps",
    "digits",
    "variety",
    "known_format",
    "coverage",
]


@dataclass(frozen=True)
class SecretClassifier:
    """A fitted random forest pipeline and the dictionary used to compute its features."""

    forest: PipelineModel
    dictionary: DataFrame


def extract_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract all candidate secrets from the full text of each document.

    Returns ``document`` (see ``documents.document_key``), ``start`` (zero-based character offset), ``value``,
    the ``before`` and ``after`` context (up to three tokens, stopping at an adjacent candidate) and ``path``.
    """
    matches_df = docs.select(
        document_key().alias("document"),
        col(path_col).cast("string").alias("path"),
        "text",
        once(regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)).alias("matches"),
    )
    split_df = (
        matches_df.filter("size(matches) > 0")
        .withColumn("gaps", once(split("text", _CANDIDATE_PATTERN)))
        .drop("text")
    )
    end_offsets_sql = prefix_scan_sql(
        "size(matches)", "0", "total + length(gaps[turn]) + length(matches[turn])"
    )
    return (
        split_df.withColumn("ends", once(expr(end_offsets_sql)))
        .select("*", posexplode("matches").alias("number", "match"))
        .withColumn("lead", regexp_extract("match", _PREFIX_PATTERN, 0))
        .selectExpr(
            "document",
            "bigint(ends[number + 1] - length(match) + length(lead)) AS start",
            "substr(match, length(lead) + 1) AS value",
            f"reverse(regexp_extract(reverse(gaps[number]), r'{_CONTEXT_WINDOW_PATTERN}', 0)) || lead AS before",
            f"regexp_extract(gaps[number + 1], r'{_CONTEXT_WINDOW_PATTERN}', 0) AS after",
            "path",
        )
    )


def build_corpus_dictionary(docs: DataFrame) -> DataFrame:
    """Return the words of 3 to 12 ASCII letters that occur in more than one document, regardless of language."""
    min_length, max_length = _WORD_LENGTH_RANGE
    tokens = array_distinct(regexp_extract_all(lower("text"), lit("[a-z0-9]++"), 0))
    doc_frequencies = docs.select(explode(tokens).alias("word")).groupBy("word").count()
    words = doc_frequencies.filter(
        col("word").rlike(f"^[a-z]{{{min_length},{max_length}}}$") & (col("count") > 1)
    )
    return materialize(words.select("word"))


def _dictionary_coverage(values: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the characters covered by at least one dictionary word, for each ``value_hash``."""
    min_length, max_length = _WORD_LENGTH_RANGE
    # Cast to binary so that substring does not scan from the start, which is slow for long values.
    substrings = (
        values.select(
            "value_hash",
            regexp_replace(lower("value"), "[^a-z]", " ")
            .cast("binary")
            .alias("letters"),
        )
        .distinct()
        .selectExpr("*", "explode(sequence(1, greatest(length(letters), 1))) AS first")
        .selectExpr("*", f"explode(sequence({min_length}, {max_length})) AS size")
        .filter("first + size - 1 <= length(letters)")
        .selectExpr(
            "value_hash",
            "first",
            "size",
            "string(substring(letters, first, size)) AS word",
        )
    )
    matched_words = join_lookup(
        substrings.filter("NOT contains(word, ' ')"),
        dictionary.select("word"),
        "word",
        "left_semi",
    )
    covered_positions = matched_words.selectExpr(
        "value_hash", "explode(sequence(first, first + size - 1)) AS place"
    )
    return covered_positions.groupBy("value_hash").agg(
        count_distinct("place").alias("covered")
    )


def _context_tokens() -> Column:
    """Return the tokens around a candidate and in its path, each prefixed with its source column."""

    def tokenize(col_name: str) -> Column:
        camel_case_split = regexp_replace(
            coalesce(col_name, lit("")), "(?<=[a-z])(?=[A-Z])", " "
        )
        return regexp_extract_all(
            lower(camel_case_split), lit(_CONTEXT_TOKEN_PATTERN), 0
        )

    def add_prefix(tokens: Column, prefix: str) -> Column:
        return transform(tokens, lambda token: concat(lit(f"{prefix} "), token))

    return concat(
        add_prefix(F.slice(reverse(tokenize("before")), 1, _CONTEXT_WINDOW), "before"),
        add_prefix(F.slice(tokenize("after"), 1, _CONTEXT_WINDOW), "after"),
        add_prefix(tokenize("path"), "path"),
    )


def with_features(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the classifier's feature columns, computed from ``value``, ``before``, ``after`` and ``path``.

    Other columns are preserved unless their name collides with a feature column.
    """
    key_col, covered_col, codes_col = (
        unique_column_name(candidates, name)
        for name in ("value_hash", "covered", "codes")
    )
    keyed_df = candidates.withColumn(key_col, unhex(sha2("value", 256)))
    num_transitions_sql = "greatest(length(value) - 1, 1)"
    small_steps_sql = f"size(filter({codes_col}, (code, at) -> abs(get({codes_col}, at + 1) - code) <= 1))"
    features = {
        "length": length("value"),
        "class_changes": expr(
            f"(regexp_count(value, '[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+') - 1) / {num_transitions_sql}"
        ),
        "small_steps": expr(f"{small_steps_sql} / {num_transitions_sql}"),
        "digits": expr("regexp_count(value, '[0-9]') / length(value)"),
        "variety": expr(
            f"size(array_distinct({codes_col})) / least(length(value), 64)"
        ),
        "known_format": col("value").rlike(_KNOWN_FORMAT_PATTERN),
        "coverage": expr(f"coalesce({covered_col}, 0) / length(value)"),
        "cues": _context_tokens(),
    }
    coverage_df = _dictionary_coverage(
        keyed_df.select(col(key_col).alias("value_hash"), "value"), dictionary
    ).toDF(key_col, covered_col)
    char_codes = expr("transform(split(value, ''), letter -> ascii(letter))")
    return (
        join_lookup(keyed_df, coverage_df, key_col)
        .withColumn(codes_col, once(char_codes))
        .withColumns(features)
        .drop(key_col, covered_col, codes_col)
    )


def fit(
    findings: DataFrame,
    dictionary: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    trees: int = 40,
) -> SecretClassifier:
    """Train on up to ``max_examples`` distinct ``extract_candidates`` rows labelled with a boolean ``is_secret``.

    Rows without a label or a value are ignored, and both classes must be present. ``dictionary`` must
    have a lowercase ``word`` column and can be any size.
    """
    labelled_df = findings.selectExpr(
        "value", "before", "after", "path", "int(is_secret) AS label"
    )
    valid_df = labelled_df.filter("label IS NOT NULL AND value != ''").distinct()
    sort_key = xxhash64(*labelled_df.columns)
    sample_df = materialize(valid_df.orderBy(sort_key).limit(max_examples))
    # Fix the partitioning and row order so that training is reproducible on any cluster.
    training_df = (
        with_features(sample_df, dictionary)
        .withColumn("order", sort_key)
        .select("order", "label", "cues", *_NUMERIC_FEATURES)
    )
    training_df = (
        materialize(training_df).repartition(8, "order").sortWithinPartitions("order")
    )
    if sample_df.select("label").distinct().count() < 2:
        raise ValueError("The findings must include both secrets and false positives")

    stages = [
        HashingTF(
            numFeatures=_NUM_CONTEXT_FEATURES,
            binary=True,
            inputCol="cues",
            outputCol="cue_flags",
        ),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, "cue_flags"], outputCol="features"
        ),
        RandomForestClassifier(
            numTrees=trees, maxDepth=10, featureSubsetStrategy="onethird", seed=42
        ),
    ]
    return SecretClassifier(
        without_summary(
            findings.sparkSession, Pipeline(stages=stages).fit(training_df)
        ),
        dictionary,
    )


def _score_candidates(
    docs: DataFrame, classifier: SecretClassifier, path_col: str
) -> DataFrame:
    candidates = materialize(extract_candidates(docs, path_col).distinct())
    scored_df = classifier.forest.transform(
        with_features(candidates, classifier.dictionary)
    )
    return scored_df.select(
        "document", "start", "value", vector_to_array("probability")[1].alias("score")
    )


def scan_secrets(
    docs: DataFrame,
    classifier: SecretClassifier,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the candidates that score at least ``threshold``.

    The columns are ``doc_id``, ``start``, ``end``, ``value_sha256`` and ``score``. Character offsets are
    zero-based and ``end`` is exclusive. Plaintext secrets are not returned.

    Null and empty texts produce no findings, a null path contributes no tokens, and null IDs are
    preserved. Texts and values are never truncated. Findings from duplicate rows are deduplicated,
    empty input returns no rows, and other columns are not read.
    """
    secrets = _score_candidates(docs, classifier, path_col).filter(
        col("score") >= threshold
    )
    return secrets.selectExpr(
        "document.doc_id",
        "start",
        "start + length(value) AS end",
        "sha2(value, 256) AS value_sha256",
        "score",
    )


def redact_secrets(
    docs: DataFrame,
    classifier: SecretClassifier,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret that ``scan_secrets`` detects with ``[SECRET]``, preserving all rows and columns."""
    secrets = _score_candidates(docs, classifier, path_col).filter(
        col("score") >= threshold
    )
    sorted_spans = expr(
        "sort_array(collect_set(struct(start, start + length(value) AS end)))"
    )
    spans_col = unique_column_name(docs, "spans")
    retained_segments_sql = f"""zip_with(
        array_prepend({spans_col}.end, 0L), array_append({spans_col}.start, length(text)),
        (since, until) -> substr(text, since + 1, until - since))"""
    docs_with_spans = join_document_result(
        docs,
        materialize(secrets.groupBy("document").agg(sorted_spans.alias("spans"))),
        spans_col,
    )
    return docs_with_spans.withColumn(
        "text", expr(f"coalesce(array_join({retained_segments_sql}, '[SECRET]'), text)")
    ).drop(spans_col)
