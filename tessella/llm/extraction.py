"""Main text of web pages by wrapper induction.

The pages of a host come from one template or a few. Each page's tree is aligned with that
of a reference page with the same layout. Slots whose text stays the same on nearly
all pages belong to the template; slots whose text varies are content. Menus, adverts,
forms and the like vary too, and go by what their elements say they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.html_tree import Page, align
from tessella.operators.joins import join_bounded
from tessella.session import fresh_folder

_TREE = "parents array<int>, labels array<string>, slots array<int>, hashes array<long>"
_PARSED = f"page_id long, url string, host string, layout long, {_TREE}, main array<boolean>, nodes array<int>, texts array<string>"
#: Reference trees are sent to every task up to this many bytes, and joined by a shuffle above.
BROADCAST_BYTES = 64 << 20
#: A layout with fewer pages is compared with the most frequent one of its host.
LAYOUT_PAGES = 10


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _layout(page: Page) -> int:
    """A number for the set of a page's outermost elements."""
    outer, names = {0}, set()
    for node, (parent, label) in enumerate(zip(page.parents, page.labels)):
        if parent in outer:
            if label.split(".")[0] in ("html", "body"):
                outer.add(node)
            else:
                names.add(label)
    return _number("\n".join(sorted(names)))


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first in range(0, len(batch), 500):
            rows = []
            for r in batch.iloc[first : first + 500].itertuples():
                page, slots = Page(r.html or ""), {}
                for node, text in page.blocks:
                    slots.setdefault(node, []).append(text)
                hashes = [_number("\n".join(t)) for t in slots.values()]
                rows.append((
                    r.page_id, r.url, r.host, _layout(page), page.parents, page.labels, list(slots), hashes,
                    [page.main[n] for n, _ in page.blocks], [n for n, _ in page.blocks], [t for _, t in page.blocks],
                ))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _PARSED.split(", ")])


def _same_slots(row) -> tuple[dict[int, int], set[int]]:
    """Where a page's slots lie in its host's reference tree, and which of them have the reference's text."""
    to = align(row.parents, row.labels, row.ref_parents, row.ref_labels)
    reference = dict(zip(row.ref_slots, row.ref_hashes))
    place = {n: to[n] for n in row.slots if to.get(n) in reference}
    return place, {n for n, text in zip(row.slots, row.hashes) if n in place and reference[place[n]] == text}


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count, for every slot of a reference, the pages with the same and with another text."""
    for batch in batches:
        votes: dict[tuple, list[int]] = {}
        for r in batch.itertuples():
            place, same = _same_slots(r)
            if len(same) == len(r.slots) == len(r.ref_slots):
                continue  # a copy of the reference says nothing about the template
            for node, slot in place.items():
                votes.setdefault((r.host, r.layout, slot), [0, 0])[node in same] += 1
        yield pd.DataFrame([(*k, *v) for k, v in votes.items()], columns=["host", "layout", "slot", "other", "same"])


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for r in batch.itertuples():
            template: set[int] = set()
            if r.template is not None:
                (place, same), slots = _same_slots(r), set(r.template)
                template = {n for n in same if place[n] in slots}
            named = [t for t, main in zip(r.texts, r.main) if main]
            other = [t for n, t, main in zip(r.nodes, r.texts, r.main) if not main and n not in template]
            if sum(map(len, named)) > sum(map(len, other)):
                out.append(" ".join(named))
            else:
                out.append(" ".join(t for n, t in zip(r.nodes, r.texts) if n not in template))
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": out})


def main_text(pages: DataFrame, least_pages: int = 3, constant_share: float = 0.9) -> DataFrame:
    """``[page_id, url, text]``: the article of every row of ``[page_id, url, html]``.

    A slot is template if at least ``least_pages`` pages have it that aren't exact copies of
    the reference, and ``constant_share`` of them have the reference's text there. Article and main elements
    that hold most of a page's text outside the template are the article, with all that stands in them. Blocks are joined by a space. Null and empty pages give an
    empty text; pages without an address have no host and no template; repeated rows are repeated. An
    empty table gives an empty result.
    """
    spark = pages.sparkSession
    folder = fresh_folder(spark, "main-text")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.nullif(host, F.lit("")).alias("host"))
    rows.mapInPandas(_parse, _PARSED).write.parquet(folder)
    parsed = spark.read.parquet(folder)

    # Each layout's reference is its first page; rare layouts take that of the host's most frequent one.
    fit = parsed.where("host is not null and size(slots) > 0")
    layouts = fit.groupBy("host", "layout").agg(F.count(F.lit(1)).alias("n"), F.min("page_id").alias("lead")).checkpoint()
    usual = layouts.groupBy("host").agg(F.max(F.struct("n", "layout")).alias("usual"))
    own = F.when(F.col("n") >= LAYOUT_PAGES, F.col("layout")).otherwise(F.col("usual.layout"))
    layouts = layouts.join(usual, "host").select("host", "layout", "lead", own.alias("template_layout")).checkpoint()
    trees = (F.col(c).alias(f"ref_{c}") for c in ("parents", "labels", "slots", "hashes"))
    leads = layouts.where("layout = template_layout").select("host", "layout", F.col("lead").alias("page_id"))
    reference = join_bounded(fit, leads, ["host", "layout", "page_id"]).select("host", "layout", *trees).dropDuplicates(["host", "layout"])
    pages_of = join_bounded(parsed, layouts.drop("lead"), ["host", "layout"], "left").drop("layout").withColumnRenamed("template_layout", "layout")

    votes = _join_trees(pages_of.select("host", "layout", "parents", "labels", "slots", "hashes"), reference, "inner")
    votes = votes.mapInPandas(_compare, "host string, layout long, slot int, other long, same long")
    votes = votes.groupBy("host", "layout", "slot").agg(F.sum("other").alias("other"), F.sum("same").alias("same"))
    template = votes.where((F.col("same") + F.col("other") >= least_pages) & (F.col("same") >= constant_share * (F.col("same") + F.col("other"))))
    wrappers = reference.join(template.groupBy("host", "layout").agg(F.collect_list("slot").alias("template")), ["host", "layout"])
    return _join_trees(pages_of, wrappers, "left").mapInPandas(_extract, "page_id long, url string, text string")


def _join_trees(pages: DataFrame, trees: DataFrame, how: str) -> DataFrame:
    """Give each page its reference; the references are measured before they are sent to all tasks."""
    trees = trees.checkpoint()
    size = trees.agg(F.sum(F.length(F.array_join("ref_labels", "")) + 40 * F.size("ref_labels"))).first()[0] or 0
    return pages.join(F.broadcast(trees) if size <= BROADCAST_BYTES else trees, ["host", "layout"], how)
