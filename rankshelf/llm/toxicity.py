"""Toxicity scoring with a classifier chain: one linear model per category, each also using earlier predictions.

Later models are trained on the out-of-fold probabilities of earlier ones, so their weights reflect how well
those generalize to unseen text. Features are hashed words, word stems and punctuation runs. Spark counts them
over the labelled sample and selects the most predictive ones for each category. The resulting small models
are fitted on the driver, and each full text is then scored on the executors without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    inline,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rankshelf.llm.frames import unique_column_name, with_struct_fields
from rankshelf.llm.spans import (
    WORD_BYTE_CLASSES,
    find_runs,
    hash_runs,
    to_list_array,
    map_slices,
)
from rankshelf.sources.scratch import materialize

STEM_BYTE_LENGTHS = (4, 6)
FEATURE_BITS = 40
# Letters, digits and all non-ASCII bytes form words (class 1); runs of ASCII punctuation are tokens too (class 2).
TOKEN_BYTE_CLASSES = WORD_BYTE_CLASSES * np.array(
    [1 if byte > 127 or chr(byte).isalnum() else 2 for byte in range(256)], np.uint8
)
UNICODE_SEPARATOR_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# A feature is selected only if its count in a category is at least this many standard deviations above chance.
MIN_FEATURE_EVIDENCE = 3.0
LASSO, RIDGE, SWEEPS = 0.1, 0.01, 25


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits: at most `max_rows` labelled rows, sampled by ID hash, and `features` features per category."""

    max_rows: int = 30_000
    features: int = 256
    folds: int = 4


class SparseEntries(NamedTuple):
    """A sparse text-by-feature matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. Row `c` of `weights` holds category `c`'s feature weights, category weights and intercept."""

    categories: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's category probabilities as a struct with the fields `p_<category>`."""
        entries = build_feature_matrix(texts, self.features)
        probabilities = np.zeros((len(self.categories), len(texts)))
        for category, weights in enumerate(self.weights):
            text_logits = np.bincount(
                entries.row, entries.value * weights[entries.column], len(texts)
            )
            probabilities[category] = _sigmoid(
                text_logits
                + weights[len(self.features) : -1] @ probabilities
                + weights[-1]
            )
        return pa.StructArray.from_arrays(
            list(probabilities), [f"p_{name}" for name in self.categories]
        )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    id_col: str = "doc_id",
) -> ClassifierChain:
    """Fit a classifier chain on the 0/1 columns `categories` of `labels`, in that order.

    A null label excludes the row from that category's model only. Labels without an ID or a matching document
    are ignored. Duplicate IDs count once, as positive if any of their rows is, and null text is treated as empty.
    A category with no positive examples, including one with no labels, gets a probability near 0 for every text.
    """
    label_array = F.array(*[F.max(col(name).cast("int")) for name in categories]).alias(
        "labels"
    )
    id_hash = xxhash64("id")
    sampled_labels = (
        labels.groupBy(col(id_col).alias("id"))
        .agg(label_array)
        .orderBy(id_hash, "id")
        .limit(config.max_rows)
    )
    sample = materialize(
        docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
        .join(broadcast(sampled_labels), "id")
        .groupBy("id", "labels")
        .agg(F.max("text").alias("text"))
        .withColumn("fold", pmod(id_hash, config.folds))
    )
    selected = _select_features(sample, len(categories), config).toArrow().to_pandas()
    features = np.unique(selected["feature"])

    @arrow_udf("columns array<int>, values array<float>")
    def vectorize_udf(texts: pa.Array) -> pa.Array:
        return map_slices(
            lambda chunk: _entries_to_arrow(
                build_feature_matrix(chunk, features), len(chunk)
            ),
            texts,
        )

    table = (
        sample.select("id", "fold", "labels", vectorize_udf("text").alias("x"))
        .toArrow()
        .sort_by("id")
        .flatten()
    )
    columns, values = (
        table[name].combine_chunks() for name in ("x.columns", "x.values")
    )
    coo_arrays = columns.value_parent_indices(), columns.flatten(), values.flatten()
    entries = SparseEntries(*[array.to_numpy() for array in coo_arrays])
    targets = (
        pc.list_flatten(table["labels"])
        .fill_null(-1)
        .to_numpy()
        .reshape(-1, len(categories))
    )
    feature_mask = np.zeros((len(categories), config.folds + 1, len(features)), bool)
    feature_mask[
        selected["category"],
        selected["held_out"],
        np.searchsorted(features, selected["feature"]),
    ] = True
    return ClassifierChain(
        tuple(categories),
        features,
        fit_chain(entries, targets, table["fold"].to_numpy(), feature_mask),
    )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, text_col: str = "text"
) -> DataFrame:
    """Add a `p_<category>` column for each category, replacing existing columns with those names.

    Null text is treated as empty. Rows are scored independently without a shuffle, so duplicate rows and nulls
    in other columns have no effect. Empty input gives empty output.
    """
    return with_struct_fields(docs, _predict_probabilities(chain, text_col))


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that score below `threshold` in each of the given `categories`, preserving all columns."""
    scores_col = unique_column_name(docs, "probabilities")
    max_score = array_max(
        F.array(*[col(scores_col)[f"p_{category}"] for category in categories])
    )
    # Filtering directly on the scores would make Spark plan a second evaluation of the model UDF.
    scored = docs.withColumn(
        scores_col, explode_outer(F.array(_predict_probabilities(chain, text_col)))
    )
    return scored.where(max_score < threshold).drop(scores_col)


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every feature occurrence, and the token count of each text."""
    tokens = find_runs(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), UNICODE_SEPARATOR_PATTERN, " "
        ),
        TOKEN_BYTE_CLASSES,
    )
    n_tokens = np.diff(tokens.bounds)
    token_rows = np.repeat(np.arange(len(texts)), n_tokens)
    rows, hashes = [token_rows], [hash_runs(tokens)]
    for size in STEM_BYTE_LENGTHS:
        longer = np.flatnonzero(tokens.lengths > size)
        rows.append(token_rows[longer])
        hashes.append(
            ~hash_runs(
                tokens._replace(
                    starts=tokens.starts[longer], lengths=np.full(len(longer), size)
                )
            )
        )
    return (
        np.concatenate(rows),
        (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).view(np.int64),
        n_tokens,
    )


def build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseEntries:
    """Build a sparse matrix of scaled term frequencies for the sorted `features`, downweighted in longer texts."""
    rows, hashes, n_tokens = extract_hashed_features(texts)
    columns = (
        pc.index_in(hashes, pa.array(features, pa.int64())).fill_null(-1).to_numpy()
    )
    packed_keys, counts = np.unique(
        rows[columns >= 0] << 32 | columns[columns >= 0], return_counts=True
    )
    entry_rows = packed_keys >> 32
    return SparseEntries(
        entry_rows,
        packed_keys & 0xFFFFFFFF,
        np.sqrt(counts / np.sqrt(1 + n_tokens[entry_rows] / 100)),
    )


def fit_chain(
    entries: SparseEntries,
    targets: np.ndarray,
    fold: np.ndarray,
    feature_mask: np.ndarray,
) -> np.ndarray:
    """Fit the weights of a `ClassifierChain`. `targets` is 1, 0 or -1 (unknown) per text and category.

    `feature_mask[category, held_out]` marks the features selected without that fold; the last entry uses all folds.
    """
    n_categories, n_fits, n_features = feature_mask.shape
    order = np.argsort(entries.column, kind="stable")
    indices_by_column = np.split(
        order, np.searchsorted(entries.column[order], np.arange(1, n_features))
    )
    columns = [
        (entries.row[indices], entries.value[indices])
        for indices in indices_by_column[:n_features]
    ]
    weights = np.zeros((n_categories, n_features + n_categories + 1))
    for category, labels in enumerate(targets.T):
        out_of_fold = np.zeros(len(fold))
        # No later model depends on the last category, so it only needs the fit on all rows.
        for held_out in range(n_fits) if category < n_categories - 1 else [n_fits - 1]:
            selected = [
                *np.flatnonzero(feature_mask[category, held_out]),
                *range(n_features, len(columns)),
            ]
            coefficients, logits = _fit_logistic(
                [columns[index] for index in selected], labels, fold != held_out
            )
            out_of_fold[fold == held_out] = _sigmoid(logits[fold == held_out])
        weights[category, [*selected, -1]] = coefficients
        columns.append((np.arange(len(fold)), out_of_fold))
    return weights


def _fit_logistic(
    columns: list[tuple], labels: np.ndarray, train_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit elastic-net logistic regression by coordinate descent. Return weights (intercept last) and all logits."""
    train_mask = train_mask & (labels >= 0)
    n_positive = np.count_nonzero(labels[train_mask])
    weights = np.zeros(len(columns) + 1)
    weights[-1] = np.log(
        (n_positive + 1e-3) / (np.count_nonzero(train_mask) - n_positive + 1)
    )
    logits = np.full(len(labels), weights[-1])
    terms = [(*column, LASSO, RIDGE) for column in columns] + [
        (slice(None), np.ones(len(labels)), 0.0, 0.0)
    ]
    for _ in range(SWEEPS):
        for index, (rows, values, lasso, ridge) in enumerate(terms):
            predicted = _sigmoid(logits[rows])
            train_values = values * train_mask[rows]
            gradient = (
                np.sum(train_values * (predicted - labels[rows]))
                + ridge * weights[index]
            )
            hessian = (
                np.sum(train_values * values * predicted * (1 - predicted)) + RIDGE
            )
            estimate = weights[index] - gradient / hessian
            step = np.clip(
                np.sign(estimate) * max(abs(estimate) - lasso / hessian, 0.0)
                - weights[index],
                -1.0,
                1.0,
            )
            weights[index] += step
            logits[rows] += step * values
    return weights, logits


def _select_features(
    sample: DataFrame, n_categories: int, config: TrainingConfig
) -> DataFrame:
    """Select the top features by z-score for each `category` and `held_out` fold, excluding that fold's rows."""

    @arrow_udf("array<long>")
    def distinct_features_udf(texts: pa.Array) -> pa.Array:
        return map_slices(_extract_distinct_features, texts)

    fits = [
        (category, held_out)
        for category in range(n_categories)
        for held_out in range(config.folds + 1)
    ]
    count_exprs = []
    for fit_index, (category, held_out) in enumerate(fits):
        label = when(col("fold") != held_out, col("labels")[category])
        count_exprs += [
            count(label).alias(f"n{fit_index}"),
            count_if(label == 1).alias(f"positive{fit_index}"),
        ]
    totals = sample.agg(*count_exprs).first()

    def build_z_score(fit_index: int) -> Column:
        base_rate = totals[f"positive{fit_index}"] / max(totals[f"n{fit_index}"], 1)
        expected = col(f"n{fit_index}") * base_rate
        z_score = try_divide(
            col(f"positive{fit_index}") - expected, sqrt(expected * (1 - base_rate))
        )
        category, held_out = map(lit, fits[fit_index])
        return struct(
            category.alias("category"),
            held_out.alias("held_out"),
            z_score.alias("evidence"),
        )

    by_feature = sample.select(
        "fold", "labels", explode_outer(distinct_features_udf("text")).alias("feature")
    )
    by_feature = (
        by_feature.groupBy("feature")
        .agg(count("feature").alias("texts"), *count_exprs)
        .where("texts > 1")
    )
    ranked = by_feature.select(
        "feature", inline(F.array(*map(build_z_score, range(len(fits)))))
    )
    rank = row_number().over(
        Window.partitionBy("category", "held_out").orderBy(desc("evidence"), "feature")
    )
    ranked = ranked.where(col("evidence") >= MIN_FEATURE_EVIDENCE).withColumn(
        "place", rank
    )
    return ranked.where(col("place") <= config.features)


def _extract_distinct_features(texts: pa.Array) -> pa.Array:
    rows, hashes, _ = extract_hashed_features(texts)
    keys = np.sort(rows << FEATURE_BITS | hashes)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return to_list_array(
        keys % (1 << FEATURE_BITS),
        np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS),
    )


def _entries_to_arrow(entries: SparseEntries, n_texts: int) -> pa.Array:
    offsets = np.searchsorted(entries.row, np.arange(n_texts + 1))
    lists = [
        to_list_array(entries.column.astype(np.int32), offsets),
        to_list_array(entries.value.astype(np.float32), offsets),
    ]
    return pa.StructArray.from_arrays(lists, ["columns", "values"])


def _predict_probabilities(chain: ClassifierChain, text_col: str) -> Column:
    @arrow_udf(", ".join(f"`p_{name}` double" for name in chain.categories))
    def probabilities_udf(texts: pa.Array) -> pa.Array:
        return map_slices(chain.predict, texts)

    return probabilities_udf(text_col)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
