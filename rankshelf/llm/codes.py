"""Int8 quantization of vectors, to reduce shuffle size in similarity search.

Quantization introduces a small angular error, which is measured. The angle between two quantized vectors is thus
within a known error bound (`slack`) of the original angle. Widening the threshold by this bound prevents false
negatives due to quantization, and only pairs within the bound of the threshold need a full-precision check.
"""

from math import acos, cos, inf, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from rankshelf.llm.cosines import paired_cosine_similarity
from rankshelf.llm.frames import with_struct_fields
from rankshelf.llm.spans import sizes_to_offsets, to_list_array

# Safety margin, well above the floating-point error of an angle computed from its cosine.
ANGLE_MARGIN = 1e-6


def quantize_vectors(nodes: DataFrame) -> DataFrame:
    """Quantize each `vector` to int8 and add `slack`, the error bound for two vectors with this angular error."""

    @arrow_udf("vector array<tinyint>, slack double")
    def quantize(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        values = vectors.flatten().to_numpy().astype(np.float64)
        offsets = sizes_to_offsets(lengths)
        max_abs = np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
        quantized = to_list_array(
            np.rint(values / max_abs * np.iinfo(np.int8).max).astype(np.int8), offsets
        )
        angular_error = np.arccos(
            np.minimum(paired_cosine_similarity(vectors, quantized), 1)
        )
        return pa.StructArray.from_arrays(
            [quantized, 2 * angular_error + ANGLE_MARGIN], ["vector", "slack"]
        )

    return with_struct_fields(nodes, quantize("vector"))


def widen_threshold(threshold: float, angle: float) -> float:
    """Widen a cosine threshold by `angle` radians. Return infinity (no matches) if the new angle is not positive."""
    widened_angle = acos(threshold) + angle
    return cos(min(widened_angle, pi)) if widened_angle > 0 else inf


def verify_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, threshold: float, slack: float
) -> DataFrame:
    """Return `node` and `other` for the `pairs` whose full-precision cosine similarity meets the threshold.

    Input and output contain each pair in both directions. The input `cosine` comes from the quantized vectors.
    """

    @arrow_udf("double")
    def exact_cosine(vectors: pa.Array, other_vectors: pa.Array) -> pa.Array:
        return pa.array(paired_cosine_similarity(vectors, other_vectors))

    pairs = pairs.where("node < other")
    vectors = nodes.select("node", "vector")
    is_definite_match = col("cosine") >= widen_threshold(threshold, -slack)
    borderline_pairs = (
        pairs.where(~is_definite_match)
        .join(vectors, "node")
        .join(vectors.toDF("other", "other_vector"), "other")
    )
    verified_pairs = borderline_pairs.where(
        exact_cosine("vector", "other_vector") >= threshold
    )
    edges = (
        pairs.where(is_definite_match)
        .select("node", "other")
        .union(verified_pairs.select("node", "other"))
    )
    return edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
