"""Extract the main text of web pages by comparing pages from the same host.

The first pass finds each host's layouts: every page votes for one and is assigned the top-voted layout it matches.
The second pass tokenizes every page. A token's occurrence vector (its count on each page of the layout) is never
materialized. It is represented by a sum of hashes, which Spark can partially aggregate however skewed the hosts
are. Only tokens found on most of a layout's pages are collected into one task, and there are at most twice as
many of those as on an average page. The third pass applies each layout's template to its pages.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    inline_outer,
    lower,
    regexp_extract,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from rankshelf.llm.frames import MAX_BROADCAST_ROWS, unique_column_name
from rankshelf.llm.markup import Page
from rankshelf.llm.spans import map_slices
from rankshelf.llm.templates import (
    Template,
    infer_template,
    extract_article,
    guess_article_start,
    find_candidate_layouts,
)
from rankshelf.operators.groups import aggregate_for_skew_join
from rankshelf.sources.scratch import materialize

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
TOKEN_METRICS = ("occurrences", "prose", "linked")
TOKEN_TYPE = pa.struct(
    {
        "layout": pa.int64(),
        "token": pa.int64(),
        "parent": pa.int64(),
        "tag": pa.string(),
        "kind": pa.int32(),
    }
    | dict.fromkeys(TOKEN_METRICS, pa.int64())
)
PATH_LIST_FIELDS = ("boilerplate", "beside", "fixed")
TEMPLATE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "layout": pa.int64(),
        "main": pa.int64(),
        **dict.fromkeys(PATH_LIST_FIELDS, pa.list_(pa.int64())),
    }
)
VOTE_TYPE = pa.struct({"layout": pa.int64(), "votes": pa.int64()})
# Pages that match none of their host's layouts are grouped and compared under this layout id.
FALLBACK_LAYOUT = -1


def infer_templates(
    pages: DataFrame, min_pages: int = 3, url: str = "url", html: str = "html"
) -> DataFrame:
    """Infer one template per `host` and `layout` with at least `min_pages` pages, using all of those pages.

    Null HTML is treated as an empty page, duplicate pages count each time, and pages without a host are ignored.
    """

    @arrow_udf(from_arrow_type(pa.list_(VOTE_TYPE)))
    def layout_votes_udf(documents: pa.Array) -> pa.Array:
        return map_slices(
            lambda chunk: pa.array(
                map(_get_layout_votes, chunk.to_pylist()), pa.list_(VOTE_TYPE)
            ),
            documents,
        )

    @arrow_udf(from_arrow_type(pa.list_(TOKEN_TYPE)))
    def page_tokens_udf(documents: pa.Array, host_layouts: pa.Array) -> pa.Array:
        return pa.array(
            (
                _extract_tokens(page, layout)
                for page, layout, _ in _match_page_layouts(documents, host_layouts)
            ),
            pa.list_(TOKEN_TYPE),
        )

    def infer_layout_template(key: tuple[pa.Scalar, ...], tokens: pa.Table) -> pa.Table:
        template = asdict(infer_template(tokens.to_pylist()))
        return pa.Table.from_pylist(
            [{"host": key[0].as_py(), "layout": key[1].as_py(), **template}],
            TEMPLATE_SCHEMA,
        )

    pages = pages.select(
        _extract_host(url).alias("host"),
        xxhash64(url, html).alias("page"),
        col(html).alias("html"),
    )
    pages = pages.where("host != ''")
    key_cols = ["host", "layout"]
    layouts = pages.select("host", inline_outer(layout_votes_udf("html"))).groupBy(
        key_cols
    )
    layouts = layouts.agg(F.sum("votes").alias("votes"), F.count("*").alias("pages"))
    layouts = materialize(
        layouts.where((col("votes") > 0) & (col("pages") >= min_pages)).drop("pages")
    )

    occurrence_hash = shiftright(xxhash64("page", "occurrences"), 34)
    tokens = materialize(
        _with_layouts(pages, col("host"), layouts, layouts.count(), "known")
        .select("host", "page", inline_outer(page_tokens_udf("html", "known")))
        .groupBy(*key_cols, "token", "parent", "tag", "kind")
        .agg(
            F.sum(occurrence_hash).alias("vector"),
            F.count("*").alias("pages"),
            *[F.sum(metric).alias(metric) for metric in TOKEN_METRICS]
        )
        .where(col("pages") >= min_pages)
    )
    # The root token appears on every page, so the maximum page count over tokens is the layout's page count.
    page_counts = aggregate_for_skew_join(
        tokens, key_cols, F.max("pages").alias("layout_pages")
    )
    frequent_tokens = tokens.join(page_counts, key_cols).where(
        "2 * pages > layout_pages"
    )
    templates = frequent_tokens.groupBy(key_cols).applyInArrow(
        infer_layout_template, from_arrow_schema(TEMPLATE_SCHEMA)
    )
    return materialize(templates.join(layouts, key_cols, "left"))


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame,
    url: str = "url",
    html: str = "html",
    output_col: str = "text",
) -> DataFrame:
    """Add the article text of each full page: its blocks in order, one per line, with whitespace collapsed.

    Null or empty HTML yields empty text. A page without a host or a template is processed on its own. Duplicate
    rows get the same text, an existing `output_col` column is replaced, and empty input yields empty output.
    """

    @arrow_udf("string")
    def main_text_udf(documents: pa.Array, host_layouts: pa.Array) -> pa.Array:
        texts = []
        for page, layout, layouts_by_id in _match_page_layouts(documents, host_layouts):
            # An unmatched page may still share boilerplate with its host's top-voted layout, so fall back to that.
            fields = layouts_by_id.get(layout) or next(
                iter(layouts_by_id.values()), None
            )
            template = (
                Template(*[fields[field] for field in ("main", *PATH_LIST_FIELDS)])
                if fields
                else Template()
            )
            texts.append(extract_article(page, template))
        return pa.array(texts, pa.string())

    n_entries = (
        templates.agg(
            F.sum(sum(size(field) for field in PATH_LIST_FIELDS) + 1)
        ).first()[0]
        or 0
    )
    template_col = unique_column_name(pages, "template")
    joined = _with_layouts(
        pages, _extract_host(url), templates, n_entries, template_col
    )
    return joined.withColumn(output_col, main_text_udf(html, template_col)).drop(
        template_col
    )


def _with_layouts(
    pages: DataFrame, host: Column, layouts: DataFrame, n_entries: int, output_col: str
) -> DataFrame:
    """Add a struct column with each page's `host` and that host's rows from `layouts`, sorted by votes descending."""
    layout_struct = struct("votes", *layouts.drop("host", "votes").columns)
    host_layouts = aggregate_for_skew_join(
        layouts,
        ["host"],
        sort_array(collect_list(layout_struct), asc=False).alias("layouts"),
    )
    host_layouts = host_layouts.select(struct("*").alias(output_col))
    host_layouts = (
        broadcast(host_layouts) if n_entries <= MAX_BROADCAST_ROWS else host_layouts
    )
    return pages.join(host_layouts, host == col(output_col)["host"], "left")


def _match_page_layouts(
    documents: pa.Array, host_layouts: pa.Array
) -> Iterator[tuple[Page, int, dict[int, dict]]]:
    """Yield each parsed page, its highest-ranked matching layout, and all its host's layout rows keyed by id."""
    current_host, layouts_by_id, ranks = None, {}, {}
    for row_idx, (document, page_host) in enumerate(
        zip(documents, host_layouts.field("host").to_pylist())
    ):
        if page_host != current_host:
            layouts = host_layouts[row_idx]["layouts"].as_py() if page_host else []
            current_host, layouts_by_id = page_host, {
                fields["layout"]: fields for fields in layouts
            }
            ranks = {layout: rank for rank, layout in enumerate(layouts_by_id)}
        page = Page(document.as_py() or "")
        matches = [
            layout
            for layout in find_candidate_layouts(page).values()
            if layout in ranks
        ]
        yield page, min(matches, key=ranks.get, default=FALLBACK_LAYOUT), layouts_by_id


def _extract_host(url: str) -> Column:
    return regexp_extract(lower(url), HOST_PATTERN, 1)


def _get_layout_votes(html: str | None) -> list[tuple]:
    """Return a page's candidate layouts and their votes as `VOTE_TYPE` rows."""
    page = Page(html or "")
    article_start = guess_article_start(page)
    return [
        (layout, int(path == article_start))
        for path, layout in find_candidate_layouts(page).items()
    ]


def _extract_tokens(page: Page, layout: int) -> list[tuple]:
    """Return a page's distinct elements and text blocks as `TOKEN_TYPE` rows."""
    element_tokens = [
        (
            layout,
            path,
            slot.parent,
            slot.tag,
            slot.kind,
            slot.occurrences,
            slot.prose,
            slot.linked,
        )
        for path, slot in page.slots.items()
    ]
    block_counts = Counter(page.blocks).items()
    text_tokens = [
        (layout, block.token, block.path, "", 0, count, count * len(block.text), 0)
        for block, count in block_counts
    ]
    return element_tokens + text_tokens
