"""Main text extraction from web pages by removing each site's templates (Bar-Yossef and Rajagopalan, 2002)."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.bounds import broadcast_if_small
from wavetally.llm.documents import text_or_empty
from wavetally.llm.html_blocks import Page
from wavetally.llm.slicing import iter_batch_slices
from wavetally.session import materialize, ensure_parallelism
from wavetally.tasks import Batches, map_batches

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def find_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.5, many_pages: int = 100
) -> DataFrame:
    """Find subtrees that occur on at least ``min_pages`` of a host's pages and are either sitewide or frequent.

    Returns ``host``, the ``subtree`` digest, ``n_pages`` and ``share``. Pages with the same content are counted once,
    so an article served at many URLs is not mistaken for a template. Counts are partially aggregated before the
    shuffle, so a host may have any number of pages. Pages without a host have no templates.

    ``is_sitewide`` flags templates that reach ``min_share``. Those specific to one section or language of a large site
    fall short of that, so ``is_frequent`` flags templates on at least ``many_pages`` pages, regardless of share,
    provided that one of those pages has no marked article.
    """
    host_pages = ensure_parallelism(
        pages.select(_extract_host(), text_or_empty("html")).where("host is not null")
    )
    hashed = map_batches(
        host_pages,
        _hash_subtrees,
        "host string, content long, unmarked boolean, subtrees array<long>",
    )
    # Append a null sentinel subtree to every page, so that its count is the host's total page count.
    occurrences = hashed.withColumn(
        "subtree", F.expr("explode(array_append(subtrees, bigint(null)))")
    )
    counts = occurrences.groupBy("host", "subtree").agg(
        F.count_distinct("content").alias("n_pages"),
        F.bool_or("unmarked").alias("unmarked"),
    )
    recurring = materialize(counts.where(F.col("n_pages") >= min_pages))
    host_totals = recurring.where("subtree is null").selectExpr(
        "host", "n_pages as host_pages"
    )
    return (
        recurring.where("subtree is not null")
        .join(host_totals, "host")
        .withColumn("share", F.expr("n_pages / host_pages"))
        .withColumn("is_sitewide", F.col("share") >= min_share)
        .withColumn("is_frequent", (F.col("n_pages") >= many_pages) & F.col("unmarked"))
        .where("is_sitewide or is_frequent")
        .drop("unmarked", "host_pages")
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame,
    min_article_pages: int = 10,
    min_article_share: float = 0.9,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of every page, with one block per line in document order.

    The host's ``templates`` are removed. Real content can repeat too, so inside an article a template is removed only
    if it reaches both ``min_article_pages`` and ``min_article_share`` of the host's pages. Ads and comments vary by
    page, and small sites have no detectable templates, so boilerplate identified from the markup is also removed.
    On pages with no marked article, all frequent templates are removed as well, including paragraphs and titles.

    Null or empty HTML gives empty text. Rows with null or duplicate ids or URLs are preserved. Other columns are
    ignored. A host's sitewide template count is bounded by its mean subtrees per page divided by the minimum share.
    Its frequent template count grows with its page count, so each page is joined only to those that it contains.
    """
    is_article_template = (F.col("n_pages") >= min_article_pages) & (
        F.col("share") >= min_article_share
    )
    templates_by_host = (
        templates.where("is_sitewide")
        .groupBy("host")
        .agg(
            F.collect_list("subtree").alias("templates"),
            F.collect_list(F.when(is_article_template, F.col("subtree"))).alias(
                "article_templates"
            ),
        )
    )
    input_pages = ensure_parallelism(
        pages.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            text_or_empty("html"),
        )
    )
    keyed_pages = input_pages.select(
        "*", _extract_host(), F.xxhash64("html").alias("markup")
    )
    templates_by_page = _find_frequent_templates_by_page(
        keyed_pages,
        templates.where("is_frequent").where(
            ~(F.col("is_sitewide") & is_article_template)
        ),
    )
    enriched_pages = keyed_pages.join(
        broadcast_if_small(materialize(templates_by_host)), "host", "left"
    )
    enriched_pages = enriched_pages.join(
        broadcast_if_small(materialize(templates_by_page)), ["host", "markup"], "left"
    )
    return map_batches(
        enriched_pages, _extract_text_batches, "page_id long, url string, text string"
    )


def _find_frequent_templates_by_page(
    pages: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return the templates found on each page with no marked article, keyed by ``host`` and ``markup``.

    Only pages from hosts that have templates are parsed.
    """
    frequent_templates = materialize(templates.select("host", "subtree"))
    candidate_pages = pages.join(
        broadcast_if_small(frequent_templates.select("host").distinct()),
        "host",
        "left_semi",
    )
    hashed = map_batches(
        candidate_pages,
        _hash_unmarked_subtrees,
        "host string, markup long, subtrees array<long>",
    )
    occurrences = hashed.select(
        "host", "markup", F.explode("subtrees").alias("subtree")
    )
    matches = occurrences.join(
        broadcast_if_small(frequent_templates), ["host", "subtree"], "left_semi"
    )
    return matches.groupBy("host", "markup").agg(
        F.collect_set("subtree").alias("frequent")
    )


def _extract_host() -> Column:
    return F.nullif(
        F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)), F.lit("")
    ).alias("host")


def _hash_subtrees(batches: Batches) -> Batches:
    for batch in iter_batch_slices(batches, "html"):
        content_hashes, unmarked, subtrees = [], [], []
        for page in map(Page, batch["html"].to_pylist()):
            content_hashes.append(
                xxhash.xxh3_64_intdigest(page.main_text().encode()) >> 1
            )
            unmarked.append(not page.marks_article)
            subtrees.append(_get_subtree_digests(page))
        digests = pa.array(subtrees, pa.list_(pa.int64()))
        yield pa.record_batch(
            {
                "host": batch["host"],
                "content": content_hashes,
                "unmarked": unmarked,
                "subtrees": digests,
            }
        )


def _hash_unmarked_subtrees(batches: Batches) -> Batches:
    for batch in iter_batch_slices(batches, "html"):
        subtrees = [
            [] if page.marks_article else _get_subtree_digests(page)
            for page in map(Page, batch["html"].to_pylist())
        ]
        yield batch.select(["host", "markup"]).append_column(
            "subtrees", pa.array(subtrees, pa.list_(pa.int64()))
        )


def _get_subtree_digests(page: Page) -> list[int]:
    return list({element.digest for element in page.elements})


def _extract_text_batches(batches: Batches) -> Batches:
    for batch in iter_batch_slices(batches, "html"):
        texts = []
        columns = batch.select(
            ["html", "templates", "article_templates", "frequent"]
        ).to_pydict()
        for html, *templates in zip(*columns.values(), strict=True):
            sitewide_digests, article_digests, frequent_digests = (
                set(digests or ()) for digests in templates
            )
            texts.append(
                Page(html).main_text(
                    sitewide_digests | frequent_digests,
                    article_digests | frequent_digests,
                )
            )
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )
