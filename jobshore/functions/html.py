"""A small HTML tree and the selector rules the page extractors use.

Built on the standard library's ``html.parser`` so executors need nothing
extra.  The tree builder copes with void elements, unclosed tags (an end tag
closes the nearest open element of that name; a stray end tag is ignored) and
attributes written without spaces between them.  Entities are decoded.

Selector rules: a selector with one class matches an element having that
class token; with several classes the element's class attribute must equal
them (white space normalised).  "Text" of an element is its descendant text
nodes joined with nothing between them; script, style and comment contents
are not text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
RAW_TEXT = frozenset(("script", "style"))


class Comment(str):
    """A comment's content, kept apart from ordinary text."""


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    # -- traversal ---------------------------------------------------------
    def iter(self) -> Iterator["Node"]:
        """Descendant elements in document order (not ``self``)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def strings(self, include_raw: bool = False, include_comments: bool = False) -> Iterator[str]:
        """Descendant text nodes in document order."""
        stack = [(self, iter(self.children))]
        while stack:
            node, it = stack[-1]
            child = next(it, None)
            if child is None:
                stack.pop()
                continue
            if isinstance(child, Node):
                if include_raw or child.tag not in RAW_TEXT:
                    stack.append((child, iter(child.children)))
            elif isinstance(child, Comment):
                if include_comments:
                    yield child
            else:
                if include_raw or node.tag not in RAW_TEXT:
                    yield child

    def text(self) -> str:
        return "".join(self.strings())

    def single_string(self) -> str | None:
        """The content when it is exactly one text (possibly through a chain
        of single-child elements); otherwise None."""
        node = self
        while True:
            kids = node.children
            if len(kids) != 1:
                return None
            only = kids[0]
            if isinstance(only, Node):
                node = only
                continue
            return None if isinstance(only, Comment) else only

    # -- matching ----------------------------------------------------------
    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def find_all(self, pred: Callable[["Node"], bool]) -> Iterator["Node"]:
        return (n for n in self.iter() if pred(n))

    def find(self, pred: Callable[["Node"], bool]) -> "Node | None":
        return next(self.find_all(pred), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("[document]", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        values: dict[str, str] = {}
        for k, v in attrs:
            values[k] = "" if v is None else v
        node = Node(tag, values, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if data:
            self.stack[-1].children.append(data)

    def handle_comment(self, data):
        self.stack[-1].children.append(Comment(data))


def parse(html: str | None) -> Node:
    """Parse a whole page into a tree.  The parser rejects some malformed
    declarations; a page with one is read again with declarations as text."""
    for source in (html or "", (html or "").replace("<!", "&lt;!")):
        builder = _TreeBuilder()
        try:
            builder.feed(source)
            builder.close()
            break
        except AssertionError:
            continue
    return builder.root


def sel(tag: str | None = None, cls: str | None = None, id_: str | None = None,
        class_contains: str | None = None) -> Callable[[Node], bool]:
    """Predicate for ``tag.class`` style selectors (see module doc)."""
    wanted = cls.split() if cls else None

    def pred(n: Node) -> bool:
        if tag is not None and n.tag != tag:
            return False
        if id_ is not None and n.attrs.get("id") != id_:
            return False
        if wanted is not None:
            have = n.classes()
            if len(wanted) == 1:
                if wanted[0] not in have:
                    return False
            elif have != wanted:
                return False
        if class_contains is not None and not any(class_contains in c for c in n.classes()):
            return False
        return True

    return pred


def first_text(root: Node, pred, strip: bool = False) -> str | None:
    node = root.find(pred)
    if node is None:
        return None
    t = node.text()
    return t.strip() if strip else t


# -- page extractors --------------------------------------------------------

def offer_fields(root: Node) -> dict:
    """Title, company, city, body and seniority of a job-offer page."""
    return {
        "libelle_emploi": first_text(root, sel("h1", "topcard__title")),
        "entreprise": first_text(root, sel("span", "topcard__flavor")),
        "ville": first_text(root, sel("span", "topcard__flavor topcard__flavor--bullet")),
        "texte": first_text(root, sel("div", "description__text description__text--rich")),
        "niveau_hierarchique": first_text(root, sel("span", "job-criteria__text job-criteria__text--criteria")),
    }


def json_ld_value(root: Node, key: str = "datePosted") -> str | None:
    """``key`` of the JSON in the first ``application/ld+json`` script, as
    text; None when the script, valid JSON, an object or the key is absent."""
    script = root.find(lambda n: n.tag == "script" and n.attrs.get("type") == "application/ld+json")
    if script is None:
        return None
    try:
        doc = json.loads("".join(script.strings(include_raw=True)))
    except ValueError:
        return None
    if not isinstance(doc, dict) or key not in doc or doc[key] is None:
        return None
    value = doc[key]
    return value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def profile_fields(root: Node) -> dict:
    """Name, city, size and sector of a company-profile page, by info-block
    position (blocks 1, 2 and 5, counted from 0)."""
    h1 = root.find(sel("h1", "strong tightAll"))
    name_span = h1.find(sel("span")) if h1 is not None else None
    blocks = list(root.find_all(sel("div", "infoEntity")))

    def block_span(i: int) -> str | None:
        if i >= len(blocks):
            return None
        span = blocks[i].find(sel("span"))
        return span.text() if span is not None else None

    return {"nom_entreprise": name_span.text() if name_span is not None else None,
            "ville": block_span(1), "taille": block_span(2), "secteur": block_span(5)}


_POINT_DECIMAL = re.compile(r"^[+-]?(\d+\.\d*|\.\d+)$")
_DIGIT_DOT_DIGIT = re.compile(r"\d\.\d")


def review_header_fields(root: Node) -> dict:
    """Company name and overall rating of a review page."""
    name = first_text(root, sel("span", id_="DivisionsDropdownComponent"), strip=True)
    rating = None
    for pred in (sel("div", "rating"), sel("div", class_contains="ratingNum"),
                 sel("span", class_contains="rating")):
        node = root.find(pred)
        if node is None:
            continue
        s = node.single_string()
        if s is not None and _POINT_DECIMAL.match(s.strip()):
            rating = s.strip()
            break
    if rating is None:
        for s in root.strings(include_raw=True, include_comments=True):
            m = _DIGIT_DOT_DIGIT.search(s)
            if m:
                rating = m.group(0)
                break
    return {"nom_entreprise": name, "note_moy_entreprise": rating}


def review_items(root: Node) -> list[dict]:
    """One dict per ``li.empReview`` with its position from 0."""
    out = []
    for pos, li in enumerate(root.find_all(sel("li", "empReview"))):
        note = li.find(sel("span", "value-title"))
        blocks = list(li.find_all(sel("div", "mt-md common__EiReviewTextStyles__allowLineBreaks")))

        def second_p(i: int) -> str | None:
            if i >= len(blocks):
                return None
            ps = list(blocks[i].find_all(sel("p")))
            return ps[1].text().strip() if len(ps) > 1 else None

        out.append({
            "position": pos,
            "date_avis": first_text(li, sel("time", "date subtle small"), strip=True),
            "note_avis": note.attrs.get("title") if note is not None else None,
            "auteur_poste": first_text(li, sel("span", "authorJobTitle middle reviewer")),
            "auteur_lieu": first_text(li, sel("span", "authorLocation")),
            "texte_avis": first_text(li, sel("p", "mainText mb-0"), strip=True),
            "avantages": second_p(0),
            "inconvenients": second_p(1),
        })
    return out
