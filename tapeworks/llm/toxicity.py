"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderation labels toxic documents but rarely clean ones, so training needs no negative examples.
The features are *stems* (word prefixes of each length), which lets one example generalize to other
forms of its words. Stems that are overrepresented in confirmed documents are selected as *markers*,
and the score is a function of their densities in a text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.llm import pu_learning
from tapeworks.llm.columns import text_or_empty
from tapeworks.llm.tables import working_tables
from tapeworks.llm.workers import apply_to_batches

_STEM_BYTES = range(3, 17)
_STEM_BITS = 24

# Densities are per 100 words, with 100 added to the word count so that one word cannot dominate.
_LENGTH_SMOOTHING_WORDS = 100

_WEIGHT_DECAY = 0.03
_OVERSAMPLING = 8

# Minimum log-likelihood ratio of a marker's count in the confirmed texts against chance. Term
# frequency is capped at two per text: a second occurrence adds signal, but further ones do not.
_MIN_SURPRISAL = 6
_MAX_TERM_FREQUENCY = 2

# ASCII bytes other than letters and digits separate words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))

# An odd multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over marker densities: the marker hashes, their weights and a bias."""

    markers: tuple[int, ...]
    weights: tuple[float, ...]
    bias: float


def fit_toxicity(
    confirmed_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    *,
    max_confirmed: int = 4000,
    max_unlabelled: int = 16_000,
    max_markers: int = 400,
) -> ToxicityModel:
    """Fit a model on both ``text`` columns; ``prior`` is the toxic fraction of ``unlabelled_df``.

    Training uses at most ``max_confirmed`` and ``max_unlabelled`` distinct texts, chosen by lowest
    hash, and collects only up to ``max_markers`` densities per text. If either input is empty or
    the prior is 0, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior is a share from 0 to 1, not {prior}")
    with working_tables(confirmed_df.sparkSession) as store:
        positive_df = _sample_texts(confirmed_df, max_confirmed).withColumn(
            "confirmed", F.lit(True)
        )
        background_df = _sample_texts(unlabelled_df, max_unlabelled).withColumn(
            "confirmed", F.lit(False)
        )
        train_df = store(positive_df.union(background_df))
        markers = _select_markers(train_df, max_markers) if 0 < prior < 1 else ()
        if not markers:
            with np.errstate(divide="ignore"):
                return ToxicityModel((), (), float(np.log(prior) - np.log1p(-prior)))
        densities = apply_to_batches(
            partial(_density_rows, markers), "binary", F.col("text")
        )
        table = train_df.select(
            "lot", "confirmed", densities.alias("densities")
        ).toArrow()

    table = table.sort_by("lot")
    packed = b"".join(table["densities"].to_pylist())
    features = np.frombuffer(packed, np.float32).reshape(-1, len(markers))
    is_confirmed = table["confirmed"].to_numpy()
    decay = _WEIGHT_DECAY / is_confirmed.sum()
    weights, bias = pu_learning.fit(
        features[is_confirmed], features[~is_confirmed], prior, decay
    )
    return ToxicityModel(markers, tuple(weights.tolist()), bias)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed solely from the full ``text``.

    Null and empty texts get the model's lowest score, as do texts without markers.
    """
    return docs_df.withColumn("toxicity", _toxicity_score(model))


def drop_toxic(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep rows with a toxicity score below 0.5, leaving the schema unchanged."""
    return docs_df.filter(_toxicity_score(model) < 0.5)


def _toxicity_score(model: ToxicityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        logits = (
            _compute_marker_densities(model.markers, texts) @ np.array(model.weights)
            + model.bias
        )
        return pa.array(pu_learning.sigmoid(logits))

    return apply_to_batches(score_batch, "double", text_or_empty().cast("binary"))


def _sample_texts(docs_df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct texts by taking those with the lowest hashes.

    Finding the cutoff only shuffles the hashes of about ``_OVERSAMPLING * limit`` rows.
    """
    text_hash = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 1)
    texts_df = docs_df.select(
        text_hash.alias("lot"), text_or_empty().cast("binary").alias("text")
    )
    candidates_df = texts_df.filter(
        F.col("lot") <= 2.0**63 * _OVERSAMPLING * limit / max(docs_df.count(), 1)
    )
    cutoff = (
        candidates_df.select("lot")
        .distinct()
        .orderBy("lot")
        .limit(limit)
        .agg(F.max("lot"))
        .first()[0]
    )
    return texts_df.filter(F.col("lot") <= cutoff).distinct()


def _select_markers(train_df: DataFrame, max_markers: int) -> tuple[int, ...]:
    """Select the stems most significantly overrepresented in confirmed versus unlabelled texts."""
    num_confirmed, num_unlabelled = train_df.selectExpr(
        "count_if(confirmed)", "count_if(!confirmed)"
    ).first()
    if not num_confirmed or not num_unlabelled:
        return ()
    stems = apply_to_batches(_counted_stems, "array<int>", F.col("text"))
    occurrences_df = train_df.select("confirmed", F.explode(stems).alias("stem"))
    counts_df = occurrences_df.groupBy("stem").agg(
        F.count_if("confirmed").alias("seen"),
        F.count_if(~F.col("confirmed")).alias("elsewhere"),
    )
    observed = F.col("seen")
    expected = (F.col("elsewhere") + 1) * num_confirmed / num_unlabelled
    surprisal = observed * F.log(observed / expected) - (observed - expected)
    significant_df = counts_df.filter(
        (observed > expected) & (surprisal >= _MIN_SURPRISAL)
    )
    ranked_df = significant_df.orderBy(surprisal.desc(), "stem")
    return tuple(row.stem for row in ranked_df.take(max_markers))


def _hash_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stem hashes, the text index of each stem, and the word count of each text.

    A word's longest stem includes the trailing space, so it matches only that exact word.
    """
    lowered = [
        text.decode(errors="replace").lower().encode() for text in texts.to_pylist()
    ]
    joined = np.frombuffer(
        b" ".join([b"", *lowered, b""]).translate(_WORD_BYTES), np.uint8
    )
    starts, ends = (np.flatnonzero(np.diff(joined == 0x20)) + 1).reshape(-1, 2).T
    text_ids = np.searchsorted(np.cumsum([len(text) + 1 for text in lowered]), starts)
    word_counts = np.bincount(text_ids, minlength=len(texts))

    hashes = np.zeros(len(starts), np.uint64)
    stems = []
    stem_text_ids = []
    for prefix_len in range(1, _STEM_BYTES.stop):
        active = np.flatnonzero(starts + prefix_len - 1 <= ends)
        starts = starts[active]
        ends = ends[active]
        text_ids = text_ids[active]
        hashes = (hashes[active] + joined[starts + prefix_len - 1]) * _HASH_MULTIPLIER
        if prefix_len in _STEM_BYTES:
            stems.append((hashes >> np.uint64(64 - _STEM_BITS)).view(np.int64))
            stem_text_ids.append(text_ids)
    return np.concatenate(stems), np.concatenate(stem_text_ids), word_counts


def _counted_stems(texts: pa.Array) -> pa.Array:
    stems, text_ids, _ = _hash_stems(texts)
    packed = np.sort(text_ids << _STEM_BITS | stems)
    packed = np.delete(
        packed,
        np.flatnonzero(packed[_MAX_TERM_FREQUENCY:] == packed[:-_MAX_TERM_FREQUENCY]),
    )
    offsets = np.searchsorted(packed, np.arange(len(texts) + 1) << _STEM_BITS).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, (packed % 2**_STEM_BITS).astype(np.int32))


def _compute_marker_densities(markers: tuple[int, ...], texts: pa.Array) -> np.ndarray:
    stems, text_ids, word_counts = _hash_stems(texts)
    is_marker = np.zeros(2**_STEM_BITS, bool)
    is_marker[list(markers)] = True
    hits = np.flatnonzero(is_marker[stems])
    order = np.argsort(markers)
    counts = np.zeros((len(texts), len(markers)))
    np.add.at(
        counts,
        (text_ids[hits], order[np.searchsorted(markers, stems[hits], sorter=order)]),
        1,
    )
    return (
        counts
        * (_LENGTH_SMOOTHING_WORDS / (word_counts + _LENGTH_SMOOTHING_WORDS))[:, None]
    )


def _density_rows(markers: tuple[int, ...], texts: pa.Array) -> pa.Array:
    return pa.array(
        map(bytes, _compute_marker_densities(markers, texts).astype(np.float32)),
        pa.binary(),
    )
