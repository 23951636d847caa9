"""Match products across title edits, using either listing ids from the raw pages or title similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from rankshelf.functions.text import tokenize_title
from rankshelf.model import PRODUCT_KEY
from rankshelf.operators.components import connected_components
from rankshelf.operators.groups import aggregate_for_skew_join, with_group_size
from rankshelf.operators.set_joins import find_similar_sets
from rankshelf.sources.scratch import materialize


def resolve_product_ids(cards: DataFrame) -> DataFrame:
    """Assign each title the minimum listing id in its connected component of shared ids and titles.

    Each title is represented by its own minimum id, so the graph contains only the small fraction of
    ids that share a title with another id.
    """
    valid_cards = cards.where("card_id is not null and brand != '' and name != ''")
    title_id_pairs = materialize(valid_cards.select(*PRODUCT_KEY, "card_id").distinct())
    titles = aggregate_for_skew_join(
        title_id_pairs, PRODUCT_KEY, F.min("card_id").alias("node")
    )
    components = connected_components(
        title_id_pairs.join(titles, list(PRODUCT_KEY)).select("node", "card_id")
    )
    resolved = titles.join(components, "node", "left").selectExpr(
        *PRODUCT_KEY,
        "coalesce(component, node) as product_id",
        "coalesce(component_size, 1) as n_card_ids"
    )
    with_title_counts = with_group_size(resolved, ["product_id"], "n_titles")
    return with_title_counts.select(
        *PRODUCT_KEY, "product_id", "n_titles", "n_card_ids"
    )


def find_similar_titles(positions: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all same-brand title pairs whose token sets have a Jaccard similarity of at least `threshold`."""
    products = positions.select(*PRODUCT_KEY).dropna().distinct()
    titles = materialize(
        products.withColumns(
            {"owner": monotonically_increasing_id(), "items": tokenize_title("name")}
        )
    )
    return (
        find_similar_sets(titles, ["brand"], threshold)
        .join(titles.selectExpr("owner as owner_a", "brand", "name as one"), "owner_a")
        .join(titles.selectExpr("owner as owner_b", "name as other"), "owner_b")
        .selectExpr(
            "brand",
            "least(one, other) as name_a",
            "greatest(one, other) as name_b",
            "similarity",
        )
    )
