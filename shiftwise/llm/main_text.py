"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of styles: the containers of their text, told apart by the
path of elements and class names that leads to them.  Text that the template of a site repeats makes its container
unimportant: over the pages that have the container, its texts recur (low entropy of the content) in the same layout (low
entropy of the presentation).  Such branches are removed from every page.  A second tree over all hosts helps
with hosts of few pages: texts that recur on other hosts in the same styles count as repeated there too.

What HTML or common names declare to be something else (menus, forms, comments, ...) is left out before.
Removal is by container, never by text: an article keeps sentences that also stand in others.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.dom import Node, parse_page
from shiftwise.session import saved

# Elements that never hold the main text.
OTHER_TAGS = frozenset("""head script style noscript template nav footer aside form button select textarea iframe svg canvas object audio
video dialog""".split())
# Words in class names, ids and roles of page parts beside the main text.
OTHER_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices popup promo related replies
share sharing sidebar social sponsor sponsored subscribe""".split())
# Names of page headers; an article may have a header of its own.
HEADERS = frozenset({"header", "masthead"})
MAIN = frozenset({"article", "main"})
ARTICLE_NAMES = frozenset({"article", "entry", "post", "story"})
# Elements that only set text; without a name they belong to the container around them.
PLAIN = frozenset("""p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th blockquote pre figure figcaption address
hgroup details summary header""".split())

PARSED = "page_id long, url string, blocks array<struct<path:string,text:string>>, layouts array<struct<path:string,layout:long>>"


def _is_other(node: Node, inside: bool) -> bool:
    """Whether an element declares itself to be beside the main text; ``inside`` an article, headers are part of it."""
    if node.tag in ("", "html", "body"):
        return False
    names = {node.tag, *node.names}
    if node.tag in MAIN and names & ARTICLE_NAMES - MAIN:
        return False  # classes of articles often list their topics as well
    return node.tag in OTHER_TAGS or bool(names & OTHER_NAMES) or bool(names & HEADERS) and not inside


def _around_main(root: Node) -> set[int]:
    """The elements that hold an article, whatever their names say."""
    found: set[int] = set()
    stack: list[tuple[Node, tuple]] = [(root, ())]
    while stack:
        node, above = stack.pop()
        if node.tag in MAIN and not _is_other(node, True):
            while above and id(above[0]) not in found:
                found.add(id(above[0]))
                above = above[1]
            continue
        stack.extend((child, (node, above)) for child in node.content if isinstance(child, Node))
    return found


def text_blocks(root: Node) -> tuple[list[tuple[str, str]], dict[str, list[str]]]:
    """The texts of a page with the path of their container, in page order, and the elements that each container sets them in."""
    blocks: list[tuple[str, str]] = []
    layouts: dict[str, list[str]] = {}
    around = _around_main(root)
    stack = [(root, "", False)]
    while stack:
        node, path, inside = stack.pop()
        if isinstance(node, str):
            blocks.append((path, node))
            continue
        inside = inside or node.tag in MAIN or not ARTICLE_NAMES.isdisjoint(node.names)
        if _is_other(node, inside) and (id(node) not in around or node.tag in OTHER_TAGS - {"form"}):  # some sites wrap whole pages in a form
            continue
        if node.tag not in PLAIN or node.names:
            path = f"{path}/{node.style}"
        layouts.setdefault(path, []).append(node.tag)
        stack.extend((child, path, inside) for child in reversed(node.content))
    return blocks, layouts


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks_type = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string())]))
    layouts_type = pa.list_(pa.struct([("path", pa.string()), ("layout", pa.int64())]))
    for batch in batches:
        ids, urls, pages = batch.columns
        parsed = [text_blocks(parse_page(html.as_py())) for html in pages]
        yield pa.RecordBatch.from_arrays([
            ids, urls, pa.array([[{"path": p, "text": t} for p, t in blocks] for blocks, _ in parsed], blocks_type),
            pa.array([[{"path": p, "layout": crc32(" ".join(tags).encode())} for p, tags in layouts.items()] for _, layouts in parsed],
                     layouts_type)], ["page_id", "url", "blocks", "layouts"])


def _importance(content: Column, layouts: Column, pages: Column, doubt: int) -> Column:
    """0 to 1; high where texts or layouts differ from page to page, and where ``pages`` are too few to tell."""
    each, sure = F.when(pages > 1, F.log(pages.cast("double"))), pages / (pages + doubt)
    return F.greatest(1 - F.coalesce(content / each, F.lit(0.0)) * sure, F.coalesce(1 - layouts / pages / each, F.lit(1.0)) * sure)


def _template_parts(features: DataFrame, threshold: float, doubt: int) -> DataFrame:
    """The containers (``host``, ``path``) of little importance on their own host, or with the same texts on all hosts.

    ``features`` counts the pages that share a text or a layout.  Every page has one layout per container, so these
    sum to the container's pages.
    """
    shared = F.log(F.col("pages").cast("double"))
    layout = [F.sum(F.when(F.col("is_layout"), F.col("pages") * shared)).alias("layouts"),
              F.sum(F.when(F.col("is_layout"), F.col("pages"))).alias("pages")]
    everywhere = features.groupBy("path", "feature", "is_layout").agg(F.sum("pages").alias("pages"))
    texts = everywhere.where(~F.col("is_layout")).select("path", "feature", shared.alias("anywhere"))
    own = (features.join(texts, ["path", "feature"], "left").groupBy("host", "path")
           .agg(F.avg(F.when(~F.col("is_layout"), shared)).alias("content"), F.avg("anywhere").alias("anywhere"), *layout))
    general = everywhere.groupBy("path").agg(*layout).withColumnsRenamed({"layouts": "all_layouts", "pages": "all_pages"})
    return (own.join(general, "path")
            .where((_importance(F.col("content"), F.col("layouts"), F.col("pages"), doubt) < threshold)
                   | (_importance(F.col("anywhere"), F.col("all_layouts"), F.col("all_pages"), doubt) < threshold)).select("host", "path"))


def _host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^.*?://([^/?#]*)", 1), F.lit("")))


def main_text(pages: DataFrame, id_column: str = "page_id", url: str = "url", html: str = "html", threshold: float = 0.8) -> DataFrame:
    """``text`` and ``n_chars`` of every page: its main text, blocks joined by blank lines, empty if there is none.

    Containers below ``threshold`` are removed, except what stands in an ``article`` or ``main`` element without a name of
    its own.  Pages without a URL form a host of their own.  Null and empty pages give an empty text; repeated rows
    are kept; whole pages are read, whatever their length.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    parsed = saved(rows.mapInArrow(_parse, PARSED), "parsed-pages").withColumn("host", _host(F.col("url")))
    texts = parsed.select("host", F.explode(F.array_distinct(F.transform("blocks", lambda b: F.struct(
        b["path"].alias("path"), F.xxhash64(b["text"]).alias("feature"), F.lit(False).alias("is_layout"))))).alias("f"))
    layouts = parsed.select("host", F.explode(F.transform("layouts", lambda b: F.struct(
        b["path"].alias("path"), b["layout"].alias("feature"), F.lit(True).alias("is_layout")))).alias("f"))
    features = saved(texts.union(layouts).select("host", "f.*").groupBy("host", "path", "feature", "is_layout").agg(F.count(F.lit(1)).alias("pages")), "page-features")
    declared = F.regexp_extract("path", "[^/]*$", 0).isin(*MAIN)
    removed = saved(_template_parts(features, threshold, doubt=20).where(~declared).groupBy("host").agg(F.collect_set("path").alias("removed")),
                    "template-parts")
    kept = F.filter("blocks", lambda b: ~F.array_contains(F.coalesce("removed", F.array().cast("array<string>")), b["path"]))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n")
    # Texts only move to their host's parts where Spark finds these too large to send to all; it then splits hot hosts.
    return (parsed.drop("layouts").join(removed, "host", "left")
            .select(F.col("page_id").alias(id_column), F.col("url").alias(url), text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
