"""Language identification using unigram models over a shared, fixed vocabulary.

Each language assigns a probability to every piece. A text's likelihood is summed over all segmentations
rather than taken from a single tokenisation. No piece spans two words, so the sum factorises by word:
training runs on the table of distinct words, and scoring evaluates each distinct word once per task.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from courtform.llm.lattice import (
    STRETCH_BYTES,
    Lattice,
    ChunkedLattice,
    build_piece_trie,
)
from courtform.llm.tasks import (
    ArrayFunction,
    WordCache,
    WordBatch,
    make_batch_udf,
    limit_arrow_batch_size,
    slice_by_size,
    split_words,
    unpack,
    sanitized_text,
)
from courtform.storage.scratch import materialize

UNDETERMINED = "und"
# Caps the model size (one parameter per piece and language), since it is collected and broadcast.
MAX_PARAMETERS = 1 << 24

_LATTICE_CELLS = 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_pieces`` has one row per vocabulary piece and one column per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_pieces: np.ndarray
    trie: tuple[np.ndarray, np.ndarray]
    longest_piece: int


def _words(texts: pa.Array) -> WordBatch:
    """Lowercase texts and split on ASCII digits, whitespace and punctuation, which carry little language signal."""
    data, offsets = unpack(pc.utf8_lower(texts))
    return split_words(data, offsets, (data - ord("a") < 26) | (data >= 0x80))


def _batch_by_length(
    words: pa.Array, num_columns: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return batches of word indices that each fit one lattice, and the indices of words that need chunking."""
    lengths = pc.binary_length(words).to_numpy()
    short_rows = np.flatnonzero(lengths <= STRETCH_BYTES)
    row_batches = [
        short_rows[rows]
        for rows in slice_by_size(
            lengths[short_rows] + 2, _LATTICE_CELLS // max(num_columns, 4)
        )
    ]
    return row_batches, np.flatnonzero(lengths > STRETCH_BYTES)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = _words(batch["text"])
        language_ids = np.repeat(batch["language"].to_numpy(), np.diff(words.bounds))
        occurrences = pa.table(
            {"language": language_ids, "word": words.values.cast(pa.binary())}
        )
        counts = occurrences.group_by(
            ["language", "word"], use_threads=False
        ).aggregate([([], "count_all")])
        yield from counts.rename_columns({"count_all": "uses"}).to_batches()


def _expected_piece_counts(
    word_counts: DataFrame,
    broadcast_trie: Broadcast,
    max_piece_length: int,
    piece_log_probs: np.ndarray,
) -> np.ndarray:
    """Compute expected piece counts per language over all segmentations under the current model (the E-step)."""
    broadcast_log_probs = word_counts.sparkSession.sparkContext.broadcast(
        piece_log_probs
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (edges, piece_ids), log_probs = broadcast_trie.value, broadcast_log_probs.value
        edges = pd.Index(edges)
        totals = np.zeros(log_probs.size)
        for batch in batches:
            language_ids = batch["language"].to_numpy()
            frequencies = batch["uses"].to_numpy()
            row_batches, long_rows = _batch_by_length(batch["word"], 1)
            for rows in row_batches:
                lattice = Lattice.of(batch["word"].take(rows), edges, piece_ids)
                word_ids = rows[lattice.word[lattice.source]]
                flat_indices = (
                    lattice.piece * log_probs.shape[1] + language_ids[word_ids]
                )
                np.add.at(
                    totals,
                    flat_indices,
                    lattice.posteriors(log_probs.take(flat_indices))
                    * frequencies[word_ids],
                )
            for row in long_rows:
                word_ids = ChunkedLattice(
                    batch["word"][row].as_py(), edges, piece_ids, max_piece_length
                )
                totals[language_ids[row] :: log_probs.shape[1]] += (
                    word_ids.expected_uses(log_probs[:, language_ids[row]])
                    * frequencies[row]
                )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch({"cell": flat_indices, "uses": totals[flat_indices]})

    partial_counts = word_counts.mapInArrow(
        compute_partial_counts, "cell long, uses double"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    broadcast_log_probs.unpersist()
    piece_counts = np.zeros(piece_log_probs.shape)
    piece_counts.put(total_counts["cell"].to_numpy(), total_counts["uses"].to_numpy())
    return piece_counts


def fit(
    docs: DataFrame,
    pieces: Sequence[bytes],
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit piece probabilities by expectation maximisation on the full ``text`` and ``lang`` label of every row.

    Unlabelled rows are ignored, null text is treated as empty, and duplicate rows are each counted.
    A ``smoothing`` fraction of each language's probability mass is spread uniformly, so no text has
    zero probability. Empty input produces a model with no languages.
    """
    spark = docs.sparkSession
    labelled = docs.where(col("lang").isNotNull())
    max_languages = MAX_PARAMETERS // len(pieces)
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"This vocabulary allows for {max_languages} languages at most"
        )
    languages = sorted(doc_counts)
    trie = build_piece_trie(pieces)
    max_piece_length = max(map(len, pieces))
    piece_log_probs = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    if languages:
        limit_arrow_batch_size(spark)
        language_id = (array_position(lit(languages), col("lang")) - 1).cast("int")
        texts = labelled.select(
            language_id.alias("language"), sanitized_text().alias("text")
        )
        partial_counts = texts.mapInArrow(
            _count_words, "language int, word binary, uses long"
        )
        word_counts = materialize(
            partial_counts.groupBy("language", "word").agg(F.sum("uses").alias("uses"))
        )
        broadcast_trie = spark.sparkContext.broadcast(trie)
        for _ in range(iterations):
            piece_counts = _expected_piece_counts(
                word_counts, broadcast_trie, max_piece_length, piece_log_probs
            )
            piece_log_probs = np.log(
                (1 - smoothing) * piece_counts / np.maximum(piece_counts.sum(axis=0), 1)
                + smoothing / len(pieces)
            )
    return LanguageModel(
        languages,
        np.log([doc_counts[language] for language in languages]),
        piece_log_probs,
        trie,
        max_piece_length,
    )


def _make_classifier(model: LanguageModel) -> ArrayFunction:
    edges = pd.Index(model.trie[0])
    piece_ids = model.trie[1]
    num_languages = len(model.languages)
    labels = pa.array([*model.languages, UNDETERMINED])

    def score_words(words: pa.Array) -> pa.Array:
        log_likelihoods = np.empty((len(words), num_languages))
        row_batches, long_rows = _batch_by_length(words, num_languages)
        for rows in row_batches:
            lattice = Lattice.of(words.take(rows), edges, piece_ids)
            log_likelihoods[rows] = lattice.log_likelihoods(
                model.log_pieces.take(lattice.piece, axis=0)
            )
        for row in long_rows:
            chunked_lattice = ChunkedLattice(
                words[row].as_py(), edges, piece_ids, model.longest_piece
            )
            log_likelihoods[row] = chunked_lattice.log_likelihood(model.log_pieces)
        return pa.FixedSizeListArray.from_arrays(log_likelihoods.ravel(), num_languages)

    score_cache = WordCache(score_words)

    def classify(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        word_scores, score_indices = score_cache.look_up(words.values)
        text_ids = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        scores_by_language = (
            word_scores.flatten().to_numpy().reshape(-1, num_languages).T
        )
        log_joint = (
            np.stack(
                [
                    np.bincount(text_ids, scores[score_indices], len(texts))
                    for scores in scores_by_language
                ],
                axis=1,
            )
            + model.log_priors
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        predictions = labels.take(
            np.where(has_letter, log_joint.argmax(axis=1), num_languages)
        )
        return pa.StructArray.from_arrays(
            [predictions, posterior * has_letter], ["lang_pred", "score"]
        )

    return classify


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its posterior probability.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Texts and words are never truncated. Ties go to the language that sorts first.
    Rows are scored independently, so duplicates are preserved and empty input produces no rows. Existing
    ``lang_pred`` and ``score`` columns are overwritten; all other columns pass through.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    return_schema = "lang_pred string, score double"
    prediction = make_batch_udf(
        docs.sparkSession,
        lambda: _make_classifier(LanguageModel(**broadcast_model.value)),
        return_schema,
    )(sanitized_text())
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )
