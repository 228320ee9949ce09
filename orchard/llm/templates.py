"""A small, sandboxed template language for chat formats, compiled to Python closures.

    {{ expression }}                       text
    {% for m in messages %}...{% endfor %} m's fields by name; loop.index, loop.first, loop.last
    {% if e %}...{% elif e %}...{% else %}...{% endif %}
    {% generation %}...{% endgeneration %} text that a model should learn to write

Expressions hold strings, whole numbers, true, false, none, names, fields (`m.role`, `m['role']`), `+`, comparisons,
`and`, `or`, `not`, brackets and the filters `escape`, `escape_name`, `trim` and `upper`. Names and fields reach only
the values passed in, never attributes of Python objects. A compiled template yields its output piece by piece and
reads `messages` one at a time, so that a long conversation never has to be held as a list.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Iterator

TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
TOKENS = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(\d+)|([A-Za-z_]\w*)|(==|!=|<=|>=|[<>+.|()\[\]]))""")
COMPARE = {"==": operator.eq, "!=": operator.ne, "<": operator.lt, ">": operator.gt, "<=": operator.le, ">=": operator.ge}
CONSTANTS = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """The template can't be read, or asks for a value that isn't there."""


def escape(text: str) -> str:
    r"""Break every `<|` of a text with a backslash, so that no control string is left; `unescape` undoes it."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_name(text: str) -> str:
    """As `escape`, for a value that must stay on one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_name(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS = {"escape": escape, "escape_name": escape_name, "trim": str.strip, "upper": str.upper}


class _Expression:
    """Reads one expression into a tree of tuples: ('value', v), ('name', n), ('field', e, key), (function, e, ...)."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        source = source.rstrip()
        while at < len(source):
            if not (m := TOKENS.match(source, at)):
                raise TemplateError(f"can't read {source[at:]!r}")
            kind = next(i for i, g in enumerate(m.groups()) if g is not None)
            self.tokens.append((("text", "number", "word", "sign")[kind], m[kind + 1]))
            at = m.end()
        self.tokens.append(("end", ""))

    def take(self, *wanted: str) -> str | None:
        kind, value = self.tokens[0]
        if value in wanted and kind in ("word", "sign"):
            self.tokens.pop(0)
            return value
        return None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"expected {wanted!r} in {self.source!r}")

    def whole(self) -> tuple:
        tree = self.either()
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return tree

    def either(self) -> tuple:
        tree = self.both()
        while self.take("or"):
            tree = ("or", tree, self.both())
        return tree

    def both(self) -> tuple:
        tree = self.negated()
        while self.take("and"):
            tree = ("and", tree, self.negated())
        return tree

    def negated(self) -> tuple:
        return (operator.not_, self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        tree = self.added()
        if sign := self.take(*COMPARE):
            tree = (COMPARE[sign], tree, self.added())
        return tree

    def added(self) -> tuple:
        tree = self.filtered()
        while self.take("+"):
            tree = (operator.add, tree, self.filtered())
        return tree

    def filtered(self) -> tuple:
        tree = self.atom()
        while True:
            if self.take("."):
                tree = ("field", tree, self.tokens.pop(0)[1])
            elif self.take("["):
                tree = ("field", tree, self.tokens.pop(0)[1][1:-1])
                self.need("]")
            elif self.take("|"):
                name = self.tokens.pop(0)[1]
                if name not in FILTERS:
                    raise TemplateError(f"no filter {name!r}")
                tree = (FILTERS[name], tree)
            else:
                return tree

    def atom(self) -> tuple:
        if self.take("("):
            tree = self.either()
            self.need(")")
            return tree
        kind, value = self.tokens.pop(0)
        if kind == "text":
            return "value", value[1:-1].replace("\\n", "\n")
        if kind == "number":
            return "value", int(value)
        if kind == "word":
            return ("value", CONSTANTS[value]) if value in CONSTANTS else ("name", value)
        raise TemplateError(f"unexpected {value!r} in {self.source!r}")


def fold(tree: tuple) -> tuple:
    """Work out the parts of an expression that hold no name."""
    kind, *parts = tree
    if kind in ("value", "name"):
        return tree
    if kind == "field":
        return kind, fold(parts[0]), parts[1]
    parts = [fold(p) for p in parts]
    if all(p[0] == "value" for p in parts):
        return "value", evaluator((kind, *parts))({})
    return kind, *parts


def evaluator(tree: tuple) -> Callable[[dict], object]:
    """A closure that gives an expression's value for a scope of names."""
    kind, *parts = tree
    if kind == "value":
        return lambda scope, value=parts[0]: value
    if kind in ("name", "field"):
        of = evaluator(parts[0]) if kind == "field" else lambda scope: scope
        key = parts[-1]

        def look_up(scope: dict) -> object:
            held = of(scope)
            if not isinstance(held, dict) or key not in held:
                raise TemplateError(f"no value {key!r}")
            return held[key]

        return look_up
    got = [evaluator(p) for p in parts]
    if kind == "and":
        return lambda scope: got[0](scope) and got[1](scope)
    if kind == "or":
        return lambda scope: got[0](scope) or got[1](scope)
    if len(got) == 1:
        return lambda scope: kind(got[0](scope))
    return lambda scope: kind(got[0](scope), got[1](scope))


def parse(template: str) -> list[tuple]:
    """The template's syntax tree, constants folded and neighbouring texts joined."""
    pieces = [p for p in TAGS.split(template) if p]

    def block(*until: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while pieces:
            piece = pieces.pop(0)
            if piece.startswith("{{"):
                tree = fold(_Expression(piece[2:-2]).whole())
                node = ("text", str(tree[1])) if tree[0] == "value" else ("show", tree)
            elif piece.startswith("{%"):
                word, _, rest = piece[2:-2].strip().partition(" ")
                if word in until:
                    return nodes, f"{word} {rest}"
                if word == "for":
                    if not (m := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest)):
                        raise TemplateError(f"can't read {piece!r}")
                    node = ("for", m[1], fold(_Expression(m[2]).whole()), block("endfor")[0])
                elif word == "if":
                    node = branch(rest)
                elif word == "generation":
                    node = ("generation", block("endgeneration")[0])
                else:
                    raise TemplateError(f"unexpected {piece!r}")
            else:
                node = ("text", piece)
            if node[0] == "text" and nodes and nodes[-1][0] == "text":
                nodes[-1] = ("text", nodes[-1][1] + node[1])
            elif node != ("text", ""):
                nodes.append(node)
        if until:
            raise TemplateError(f"{until[-1]} is missing")
        return nodes, ""

    def branch(condition: str) -> tuple:
        test = fold(_Expression(condition).whole())
        then, ended = block("elif", "else", "endif")
        word, _, rest = ended.partition(" ")
        other = [branch(rest)] if word == "elif" else block("endif")[0] if word == "else" else []
        return "if", test, then, other

    return block()[0]


Piece = tuple[str, bool]


def compile_template(template: str) -> Callable[[dict], Iterator[Piece]]:
    """A function of a scope of names that yields (text, whether a model should learn it)."""
    run = _block(parse(template), False)
    return lambda scope: run(dict(scope))


def _block(nodes: list[tuple], learned: bool) -> Callable[[dict], Iterator[Piece]]:
    steps = [_step(n, learned) for n in nodes]

    def run(scope: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return run


def _step(node: tuple, learned: bool) -> Callable[[dict], Iterable[Piece]]:
    kind, *parts = node
    if kind == "text":
        constant = ((parts[0], learned),)
        return lambda scope: constant
    if kind == "show":
        value = evaluator(parts[0])
        return lambda scope: ((str(value(scope)), learned),)
    if kind == "generation":
        return _block(parts[0], True)
    if kind == "if":
        test, then, other = evaluator(parts[0]), _block(parts[1], learned), _block(parts[2], learned)
        return lambda scope: then(scope) if test(scope) else other(scope)
    name, items, body = parts[0], evaluator(parts[1]), _block(parts[2], learned)

    def loop(scope: dict) -> Iterator[Piece]:
        rest, none = iter(items(scope)), object()
        item, index = next(rest, none), 1
        while item is not none:
            after = next(rest, none)
            yield from body(scope | {name: item, "loop": {"index": index, "first": index == 1, "last": after is none}})
            item, index = after, index + 1

    return loop
