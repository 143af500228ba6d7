"""A small sandboxed template language, compiled to Python closures.

Templates are text with ``{{ expression }}``, ``{% if %}``, ``{% for %}``,
``{% set %}`` and ``{# comment #}``; a dash inside a tag (``{%- -%}``) strips the
white space beside it.  ``{% generation %}`` to ``{% endgeneration %}`` marks what
a model is to learn.  Expressions have literals, names, ``a.b`` and ``a[b]`` on
mappings and lists, ``a[n:]``, arithmetic, comparisons, ``in``, ``is``, ``and``,
``or``, ``not``, ``x if y else z`` and filters (``a | trim``).  Nothing reaches
Python objects: attributes are keys of mappings, and there are no calls but filters.

A template is parsed into a tree, whose constant parts are then computed once,
and each node becomes a closure.  Rendering yields fragments as it goes.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from enum import Enum
from itertools import islice
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """The template can't be parsed, or asks for what it may not do."""


class Mark(Enum):
    """Fragments that open and close a passage to learn."""
    OPEN = 1
    CLOSE = 2


class Node(NamedTuple):
    """A node of the syntax tree: what it is, and its parts (nodes, lists of nodes or plain values)."""
    kind: str
    parts: tuple = ()


class Messages:
    """A conversation's messages, read once and in order; the first may be looked at before."""

    def __init__(self, messages: Iterable[Mapping]):
        self._rest = iter(messages)
        self.first = next(self._rest, None)
        self._read = False

    def __iter__(self) -> Iterator[Mapping]:
        if self._read:
            raise TemplateError("a template may go through the messages once only")
        self._read = True
        if self.first is not None:
            yield self.first
        yield from self._rest


# Parsing ------------------------------------------------------------------------------

_QUOTED = r"'(?:\\.|[^'\\])*'|\"(?:\\.|[^\"\\])*\""
_TAG = re.compile(r"\{#.*?#\}|\{(\{|%)(-?)((?:" + _QUOTED + r"|[^'\"])*?)(-?)(?:\}\}|%\})", re.S)
_TOKEN = re.compile(r"\s*(?:(" + _QUOTED + r")|(\d+(?:\.\d+)?)|(\w+)|(==|!=|<=|>=|[-+*%~|.,:()\[\]<>=]))", re.S)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_CONSTANTS = {"true": True, "false": False, "none": None, "True": True, "False": False, "None": None}
_COMPARISONS = {"==", "!=", "<", "<=", ">", ">=", "in"}


class _Expression:
    """Recursive descent over the tokens of one tag."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, str]] = []
        source, at = source.strip(), 0
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"unexpected {source[at:at + 20]!r}")
            self.tokens.append((("string", "number", "name", "sign")[m.lastindex - 1], m[m.lastindex]))
            at = m.end()
        self.at = 0

    def take(self, *values: str) -> str | None:
        """The next token's text if it is one of these signs or words."""
        if self.at < len(self.tokens):
            kind, value = self.tokens[self.at]
            if kind in ("name", "sign") and value in values:
                self.at += 1
                return value
        return None

    def need(self, value: str) -> None:
        if not self.take(value):
            raise TemplateError(f"{value!r} is missing")

    def name(self) -> str:
        if self.at < len(self.tokens) and self.tokens[self.at][0] == "name":
            self.at += 1
            return self.tokens[self.at - 1][1]
        raise TemplateError("a name is missing")

    def whole(self) -> Node:
        found = self.choice()
        self.end()
        return found

    def end(self) -> None:
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")

    def choice(self) -> Node:
        value = self.either()
        if self.take("if"):
            condition = self.either()
            value = Node("choice", (condition, value, self.choice() if self.take("else") else Node("value", (None,))))
        return value

    def either(self) -> Node:
        found = self.both()
        while self.take("or"):
            found = Node("or", (found, self.both()))
        return found

    def both(self) -> Node:
        found = self.negated()
        while self.take("and"):
            found = Node("and", (found, self.negated()))
        return found

    def negated(self) -> Node:
        return Node("not", (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Node:
        found = self.sum()
        while True:
            if sign := self.take(*_COMPARISONS):
                found = Node(sign, (found, self.sum()))
            elif self.take("not"):
                self.need("in")
                found = Node("not", (Node("in", (found, self.sum())),))
            elif self.take("is"):
                negative, test = self.take("not"), self.name()
                if test not in TESTS:
                    raise TemplateError(f"no test is called {test!r}")
                found = Node(f"is {test}", (found,))
                found = Node("not", (found,)) if negative else found
            else:
                return found

    def sum(self) -> Node:
        found = self.product()
        while sign := self.take("+", "-", "~"):
            found = Node(sign, (found, self.product()))
        return found

    def product(self) -> Node:
        found = self.signed()
        while sign := self.take("*", "%"):
            found = Node(sign, (found, self.signed()))
        return found

    def signed(self) -> Node:
        return Node("-", (Node("value", (0,)), self.signed())) if self.take("-") else self.filtered()

    def filtered(self) -> Node:
        found = self.single()
        while True:
            if self.take("."):
                found = Node("item", (found, Node("value", (self.name(),))))
            elif self.take("["):
                key = self.choice()
                found = Node("from" if self.take(":") else "item", (found, key))
                self.need("]")
            elif self.take("|"):
                name = self.name()
                if name not in FILTERS:
                    raise TemplateError(f"no filter is called {name!r}")
                found = Node(f"| {name}", (found, *(self.listed(")") if self.take("(") else ())))
            else:
                return found

    def listed(self, end: str) -> list[Node]:
        found = []
        while not self.take(end):
            if found:
                self.need(",")
            found.append(self.choice())
        return found

    def single(self) -> Node:
        if self.take("("):
            found = self.choice()
            self.need(")")
            return found
        if self.take("["):
            return Node("list", tuple(self.listed("]")))
        if self.at >= len(self.tokens):
            raise TemplateError("an expression ends too early")
        kind, value = self.tokens[self.at]
        self.at += 1
        if kind == "string":
            return Node("value", (re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), value[1:-1], flags=re.S),))
        if kind == "number":
            return Node("value", (float(value) if "." in value else int(value),))
        if kind == "name":
            return Node("value", (_CONSTANTS[value],)) if value in _CONSTANTS else Node("name", (value,))
        raise TemplateError(f"unexpected {value!r}")


def parse(source: str) -> list[Node]:
    """The template's statements as a syntax tree."""
    pieces: list[tuple[str, str]] = []
    at, strip = 0, False
    for tag in _TAG.finditer(source):
        text = source[at:tag.start()]
        text = text.lstrip() if strip else text
        pieces.append(("text", text.rstrip() if tag[2] else text))
        if tag[1]:
            pieces.append(("output" if tag[1] == "{" else "tag", tag[3]))
        at, strip = tag.end(), bool(tag[4])
    pieces.append(("text", source[at:].lstrip() if strip else source[at:]))
    if any(kind == "text" and re.search(r"\{[{%#]", text) for kind, text in pieces):
        raise TemplateError("a tag isn't closed")
    rest = iter(pieces)
    found, _, _ = _block(rest, ())
    return found


def _block(pieces: Iterator[tuple[str, str]], ends: tuple[str, ...]) -> tuple[list[Node], str, _Expression | None]:
    """Statements up to a tag that starts with one of ``ends``; that word and the rest of its tag."""
    found: list[Node] = []
    for kind, content in pieces:
        if kind == "text":
            found.append(Node("output", (Node("value", (content,)),)))
            continue
        tag = _Expression(content)
        if kind == "output":
            found.append(Node("output", (tag.whole(),)))
            continue
        word = tag.name()
        if word in ends:
            return found, word, tag
        if word == "if":
            found.append(_branch(pieces, tag))
        elif word == "for":
            name = tag.name()
            tag.need("in")
            items = tag.whole()
            body, end, _ = _block(pieces, ("else", "endfor"))
            empty = _block(pieces, ("endfor",))[0] if end == "else" else []
            found.append(Node("for", (name, items, body, empty)))
        elif word == "set":
            name = tag.name()
            tag.need("=")
            found.append(Node("set", (name, tag.whole())))
        elif word == "generation":
            found.append(Node("generation", (_block(pieces, ("endgeneration",))[0],)))
        else:
            raise TemplateError(f"unexpected tag {word!r}")
    if ends:
        raise TemplateError(f"{ends[-1]!r} is missing")
    return found, "", None


def _branch(pieces: Iterator[tuple[str, str]], tag: _Expression) -> Node:
    condition = tag.whole()
    body, end, rest = _block(pieces, ("elif", "else", "endif"))
    other = [_branch(pieces, rest)] if end == "elif" else _block(pieces, ("endif",))[0] if end == "else" else []
    return Node("if", (condition, body, other))


# Values -------------------------------------------------------------------------------

def shown(value: Any) -> str:
    """A value as it stands in the output; what is missing is empty."""
    return value if isinstance(value, str) else "" if value is None else str(value)


def _item(holder: Any, key: Any) -> Any:
    if isinstance(holder, Messages):
        if key != 0 or isinstance(key, bool):
            raise TemplateError("only the first message can be looked at outside a loop")
        return holder.first
    if isinstance(holder, Mapping):
        return holder.get(key)
    if isinstance(holder, (list, str)) and isinstance(key, int):
        return holder[key] if -len(holder) <= key < len(holder) else None
    if holder is None:
        raise TemplateError(f"nothing has no {key!r}")
    return None


def _from(holder: Any, start: Any) -> Any:
    return islice(holder, start, None) if isinstance(holder, Messages) else holder[start:]


def _times(a: Any, b: Any) -> Any:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return a * b
    raise TemplateError("only numbers can be multiplied")


def _modulo(a: Any, b: Any) -> Any:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return a % b
    raise TemplateError("only numbers have a remainder")


# Control strings start with <| ; a backslash put between the two signs hides
# them, and one more is added where there are some already.
def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


FILTERS: dict[str, Callable[..., Any]] = {
    "trim": lambda v: shown(v).strip(), "upper": lambda v: shown(v).upper(), "lower": lambda v: shown(v).lower(),
    "length": lambda v: len(v), "default": lambda v, other="": other if v is None else v,
    "replace": lambda v, old, new: shown(v).replace(old, new), "string": shown,
    "join": lambda v, between="": between.join(map(shown, v)), "escaped": lambda v: escaped(shown(v)),
}
TESTS: dict[str, Callable[[Any], bool]] = {
    "defined": lambda v: v is not None, "none": lambda v: v is None, "string": lambda v: isinstance(v, str),
}
_PURE: dict[str, Callable[..., Any]] = {
    "==": operator.eq, "!=": operator.ne, "<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge,
    "in": lambda a, b: a in b, "not": operator.not_, "+": operator.add, "-": operator.sub, "*": _times, "%": _modulo,
    "~": lambda a, b: shown(a) + shown(b), "item": _item, "from": _from, "list": lambda *v: list(v),
    **{f"| {name}": f for name, f in FILTERS.items()}, **{f"is {name}": f for name, f in TESTS.items()},
}


# Folding ------------------------------------------------------------------------------

def fold(node: Node) -> Node:
    """The expression with its constant parts computed."""
    if node.kind in ("value", "name"):
        return node
    parts = tuple(fold(p) for p in node.parts)
    known = [p.kind == "value" for p in parts]
    if node.kind in ("and", "or", "choice") and known[0]:
        if node.kind == "choice":
            return parts[1] if parts[0].parts[0] else parts[2]
        return parts[1] if bool(parts[0].parts[0]) == (node.kind == "and") else parts[0]
    if node.kind in _PURE and all(known):
        try:
            return Node("value", (_PURE[node.kind](*[p.parts[0] for p in parts]),))
        except TypeError as error:
            raise TemplateError(str(error)) from error
    return Node(node.kind, parts)


def fold_all(nodes: list[Node]) -> list[Node]:
    """Statements with constants computed: dead branches go, and neighbouring texts become one."""
    found: list[Node] = []
    for kind, parts in nodes:
        if kind == "if":
            condition, body, other = fold(parts[0]), fold_all(parts[1]), fold_all(parts[2])
            new = ((body if condition.parts[0] else other) if condition.kind == "value"
                   else [Node("if", (condition, body, other))])
        elif kind == "for":
            new = [Node("for", (parts[0], fold(parts[1]), fold_all(parts[2]), fold_all(parts[3])))]
        elif kind == "set":
            new = [Node("set", (parts[0], fold(parts[1])))]
        elif kind == "generation":
            new = [Node("generation", (fold_all(parts[0]),))]
        else:
            value = fold(parts[0])
            new = [Node("output", (Node("value", (shown(value.parts[0]),)) if value.kind == "value" else value,))]
        for node in new:
            if _text(node) == "":
                continue
            if found and _text(node) is not None and _text(found[-1]) is not None:
                node = Node("output", (Node("value", (_text(found.pop()) + _text(node),)),))
            found.append(node)
    return found


def _text(node: Node) -> str | None:
    return node.parts[0].parts[0] if node.kind == "output" and node.parts[0].kind == "value" else None


# Closures -----------------------------------------------------------------------------

Scope = dict[str, Any]


def _value(node: Node) -> Callable[[Scope], Any]:
    kind, parts = node
    if kind == "value":
        return lambda scope: parts[0]
    if kind == "name":
        return lambda scope: scope.get(parts[0])
    of = [_value(p) for p in parts]
    if kind == "and":
        return lambda scope: of[0](scope) and of[1](scope)
    if kind == "or":
        return lambda scope: of[0](scope) or of[1](scope)
    if kind == "choice":
        return lambda scope: of[1](scope) if of[0](scope) else of[2](scope)
    do = _PURE[kind]

    def computed(scope: Scope) -> Any:
        try:
            return do(*[f(scope) for f in of])
        except TypeError as error:
            raise TemplateError(str(error)) from error
    return computed


def _statements(nodes: list[Node]) -> Callable[[Scope], Iterator[str | Mark]]:
    steps = [_statement(n) for n in nodes]

    def run(scope: Scope) -> Iterator[str | Mark]:
        for step in steps:
            yield from step(scope)
    return run


def _statement(node: Node) -> Callable[[Scope], Iterable[str | Mark]]:
    kind, parts = node
    if kind == "output":
        if (text := _text(node)) is not None:
            return lambda scope: (text,)
        value = _value(parts[0])
        return lambda scope: (shown(value(scope)),)
    if kind == "set":
        value = _value(parts[1])

        def assign(scope: Scope) -> Iterable[str]:
            scope[parts[0]] = value(scope)
            return ()
        return assign
    if kind == "if":
        condition, body, other = _value(parts[0]), _statements(parts[1]), _statements(parts[2])
        return lambda scope: body(scope) if condition(scope) else other(scope)
    if kind == "generation":
        marked = _statements(parts[0])

        def learned(scope: Scope) -> Iterator[str | Mark]:
            yield Mark.OPEN
            yield from marked(scope)
            yield Mark.CLOSE
        return learned
    name, items, body, empty = parts[0], _value(parts[1]), _statements(parts[2]), _statements(parts[3])

    def loop(scope: Scope) -> Iterator[str | Mark]:
        rest, last = iter(items(scope) or ()), object()
        item, before, n = next(rest, last), None, 0
        if item is last:
            yield from empty(scope)
        while item is not last:
            after = next(rest, last)
            yield from body(scope | {name: item, "loop": {
                "index": n + 1, "index0": n, "first": n == 0, "last": after is last, "previtem": before,
                "nextitem": None if after is last else after}})
            before, item, n = item, after, n + 1
    return loop


def compiled(source: str) -> Callable[[Scope], Iterator[str | Mark]]:
    """The template as a function: from named values to fragments of output and marks."""
    run = _statements(fold_all(parse(source)))
    return lambda scope: run(dict(scope))
