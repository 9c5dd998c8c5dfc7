"""The main text of web pages, block by block.

A first pass labels blocks: what lies in a menu, footer, form, advert or the
like, or is mostly link text, is boilerplate; long blocks with enough stop words
are content.  How many are enough follows from the page's own share of them.  A
second pass gives the undecided blocks the label of the nearest decided ones.
Where a page marks its article, only blocks in it count.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+|[^>]*)>|<[a-zA-Z/!?][^>]*(?:>|$)""")
HIDDEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|$)|<title\b[^>]*>(?:(?:(?!<(?:/head|body|title)\b).)*?</title\s*>|[^<]*)", re.I | re.S
)
# Elements whose text is not shown or not part of the page's text; one without an end hides nothing.
UNREAD = {
    name: re.compile(rf"</{name}\s*>", re.I) for name in ("template", "noscript", "svg", "iframe", "textarea", "select", "object", "math")
}
UNREAD_START = re.compile(rf"<({'|'.join(UNREAD)})\b[^>]*>", re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements that end a run of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without a closing tag of their own that matters here.
LOOSE = frozenset("p hr li dd dt td th tr html body tbody thead tfoot".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog fieldset button".split())
# Words in a class, id or role that name something other than the article.
NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent "
    "disclaimer disqus footer login menu modal nav navbar navigation newsletter notice notices outbrain pager pagination popup promo promoted "
    "recommended related replies search share sharing sidebar signup skip social sponsor sponsored subscribe taboola toolbar widget".split()
)
# Frequent words of the languages that can be told apart.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has he in is it of on or that the this to was were will with "
    "au aux avec dans de des du elle en est et il je la le les ne pas pour que qui se sur un une "
    "als auch auf das dem den der des die ein eine für ist mit nicht sich sie und von werden wie zu "
    "al como con del el es está los las más no para pero por su una y "
    "amb els les més per què són uma um não os as com mais dos da do ao foi il lo gli che di non per sono della è și în este nu cu din pentru "
    "het een van niet zijn voor met op te och att det som på är inte för med av jeg ikke til har på af og ek þ í að og er sem ekki agus "
    "dhe i w na z się nie jest to że do jak o od po za a v se je že s k ve si na so ne sa da su u od "
    "и в не на что с по это как к из за от для он у о же і та що до є й се са от да е че во дека "
    "és hogy nem egy az ja on ei että se oli ovat ega see ka bir ve bu için ile da de ne və bilən və bu ilə va bilan uchun "
    "мен және бұл бир жана менен "
    "के का की में है और से को एक यह এই ও এবং একটি থেকে અને છે એક માં ਦੇ ਦੀ ਹੈ ਅਤੇ ਵਿੱਚ र को मा छ आणि आहे و کے کی میں ہے اور سے".split()
)
# Class words that name the head of a page unless they lie in an article.
HEADS = frozenset("header masthead site-header page-header site-head".split())
# A class word that begins with one of these tells of the page or its subject, not of the element.
MODIFIERS = frozenset("has no with without category tag".split())
SHORT, DENSE, LINKED = 70, 0.2, 0.5
# A page with a smaller share of stop words is in a language without any here.
KNOWN = 0.05


@dataclass
class Block:
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    barred: bool = False
    listed: bool = False
    article: int = 0
    spare: bool = False
    text: str = ""


def _is_named_aside(attributes: str, inside: int) -> bool:
    """Whether a class, id or role names something other than the text, for an element ``inside`` an article or in none (0)."""
    for found in NAMED.findall(attributes):
        for word in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", "".join(found)).lower().split():
            if not inside and word in HEADS:
                return True
            parts = re.split(r"[^a-z]+", word)
            if parts[0] not in MODIFIERS and not NAMES.isdisjoint(parts):
                return True
    return False


def _without_unread(page: str) -> str:
    """``page`` without the elements in ``UNREAD``.  Each end is looked for once, so the time grows with the page's length."""
    parts, at, endless = [], 0, set()
    for start in UNREAD_START.finditer(page):
        name = start[1].lower()
        if start.start() < at or name in endless:
            continue
        end = UNREAD[name].search(page, start.end())
        if end:
            parts += [page[at : start.start()], " "]
            at = end.end()
        else:
            endless.add(name)
    return "".join(parts) + page[at:]


def _blocks(page: str) -> list[Block]:
    """The runs of text between block elements, with where they lie."""
    page = _without_unread(HIDDEN.sub(" ", page))
    open_, blocks, articles, at = [], [Block()], 0, 0
    # In a link; around whole blocks if one begins before any of its text; and how many elements were open when it began.
    link, around, depth = False, False, 0

    def add(text: str) -> None:
        if text:
            blocks[-1].pieces.append(text)
            if link:
                blocks[-1].linked += len("".join(html.unescape(text).split()))

    for tag in TAG.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        closing = bool(tag[1])
        if name == "a":
            link, around, depth = not closing, False, len(open_)
        elif name == "br":
            add(" ")
        if name not in BLOCKS and name not in BOILERPLATE:
            continue
        aside = False
        around = link and (around or (not closing and not blocks[-1].linked))
        if name in LOOSE:
            aside = not closing and name in ("p", "li") and _is_named_aside(tag[3], open_[-1][3] if open_ else 0)
        else:
            if not closing:
                # Barred by its kind, barred by a name, in which article, and whether that article lies in something barred by a name.
                hard, named, inside, spare = open_[-1][1:] if open_ else (False, False, 0, False)
                named_aside = name != "body" and _is_named_aside(tag[3], inside)
                hard = hard or name in BOILERPLATE or (name == "header" and not inside)
                if name in ("article", "main") and not inside:
                    articles += 1
                    inside, spare, named = articles, name == "article" and (named or named_aside), False
                else:
                    named = named or named_aside
                open_.append((name, hard, named, inside, spare))
            elif any(x[0] == name for x in open_):
                while open_.pop()[0] != name:
                    pass
        link = around = around and len(open_) >= depth
        hard, named, inside, spare = open_[-1][1:] if open_ else (False, False, 0, False)
        blocks.append(Block(barred=hard or named or aside, listed=name == "li" and not closing, article=inside, spare=spare))
    add(re.sub(r"<[a-zA-Z/!?]?[^<]*$", "", page[at:]))
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.pieces)).split())
    return [b for b in blocks if b.text]


def _stop_words(block: Block) -> tuple[int, int]:
    """How many words of a block are stop words, and how many words it has."""
    words = block.text.lower().split()
    return sum(w in STOP_WORDS for w in words), len(words)


def _label(block: Block, dense: float) -> bool | None:
    """Whether a block is content, from its links, its length and a share of stop words of at least ``dense``; None if they do not tell."""
    if block.linked > LINKED * len(block.text.replace(" ", "")):
        return None if block.article and not block.listed else False
    if len(block.text) < SHORT:
        return None
    stops, words = _stop_words(block)
    return True if stops >= dense * words else None if block.article or stops else False


def main_text(page: str | None) -> str:
    """The blocks of a page's article, one per line; empty if there are none.

    An article in an element that is named like an aside counts if the page has no other text.
    """
    blocks = [b for b in _blocks(page or "") if not b.barred]
    return _chosen([b for b in blocks if not b.spare]) or _chosen([b for b in blocks if b.spare])


def _chosen(blocks: list[Block]) -> str:
    if any(b.article for b in blocks):
        blocks = [b for b in blocks if b.article]
    stops, words = map(sum, zip(*map(_stop_words, blocks), strict=True)) if blocks else (0, 0)
    share = stops / words if words else 0
    labels = [_label(b, min(DENSE, share / 2) if share >= KNOWN else 0) for b in blocks]
    before, after, last = [], [], None
    for label in labels:
        last = last if label is None else label
        before.append(last)
    last = None
    for label in reversed(labels):
        last = last if label is None else label
        after.append(last)
    # Without any content to lie next to, short blocks count if they are long together.
    alone = True not in labels and sum(len(b.text) for b, label in zip(blocks, labels, strict=True) if label is None) >= SHORT
    kept = []
    for block, label, a, b in zip(blocks, labels, before, reversed(after), strict=True):
        if label or (label is None and (True in (a, b) or block.article or alone)):
            kept.append(block.text)
    return "\n".join(kept)


def main_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without ``html_col``, but with ``text`` (see :func:`main_text`) and ``n_chars``, its code points.

    Null pages count as empty.  Columns of ``pages`` named ``text`` or ``n_chars`` are replaced.
    """
    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    ship_package(pages.sparkSession)
    frame = pages.select(*others, F.col(html_col).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(len(others))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=batch.schema.names)

    return frame.mapInArrow(extract, frame.schema).withColumn("n_chars", F.length("text").cast("long"))
