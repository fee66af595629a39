"""A small sandboxed template language, compiled to Python closures.

    text  {{ expression }}  {% for x in expression %}..{% endfor %}
    {% if expression %}..{% else %}..{% endif %}  {% generation %}..{% endgeneration %}

Expressions know strings, whole numbers, names, fields (turn.role), ==, !=,
+, and, or, not, brackets and filters (turn.text | trim). A field is a key of a
mapping, never a Python attribute, and only the given filters can be called.
What stands between generation marks is what a model is to learn to write.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

Expression = Callable[[dict], Any]
_TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKENS = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[+|().]))""")
_WORDS = {"and", "or", "not", "in"}
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """A template that can't be compiled or rendered."""


class Output:
    """Rendered text with the spans (start, end) that a model is to write."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.generated: list[tuple[int, int]] = []

    def write(self, value) -> None:
        text = value if isinstance(value, str) else "" if value is None else str(value)
        self.parts.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.parts)


# Syntax tree: ("text", str), ("value", expression), ("for", name, expression, body),
# ("if", expression, body, body), ("generation", body); expressions are ("constant", value),
# ("name", name), ("field", of, name), ("filter", of, name), ("not", of) or (operator, left, right).


class _Parser:
    def __init__(self, source: str, line: str):
        self.line, self.tokens, at = line, [], 0
        source = source.strip()
        while at < len(source):
            match = _TOKENS.match(source, at)
            if not match:
                raise TemplateError(f"can't read {source[at:]!r} in {line!r}")
            string, number, name, sign = match.groups()
            if string:
                self.tokens.append(("constant", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), string[1:-1], flags=re.DOTALL)))
            elif number:
                self.tokens.append(("constant", int(number)))
            else:
                self.tokens.append(("sign" if sign or name in _WORDS else "name", sign or name))
            at = match.end()

    def take(self, *signs: str) -> str | None:
        if self.tokens and self.tokens[0][0] == "sign" and self.tokens[0][1] in signs:
            return self.tokens.pop(0)[1]
        return None

    def name(self) -> str:
        if not self.tokens or self.tokens[0][0] != "name":
            raise TemplateError(f"a name is missing in {self.line!r}")
        return self.tokens.pop(0)[1]

    def whole(self):
        tree = self.either()
        if self.tokens:
            raise TemplateError(f"{self.tokens[0][1]!r} is left over in {self.line!r}")
        return tree

    def _chain(self, signs: tuple[str, ...], inner):
        tree = inner()
        while sign := self.take(*signs):
            tree = (sign, tree, inner())
        return tree

    def either(self):
        return self._chain(("or",), self.both)

    def both(self):
        return self._chain(("and",), self.negation)

    def negation(self):
        return ("not", self.negation()) if self.take("not") else self._chain(("==", "!="), self.total)

    def total(self):
        return self._chain(("+",), self.filtered)

    def filtered(self):
        tree = self.atom()
        while sign := self.take(".", "|"):
            tree = ("field" if sign == "." else "filter", tree, self.name())
        return tree

    def atom(self):
        if self.take("("):
            tree = self.either()
            if not self.take(")"):
                raise TemplateError(f"a bracket is open in {self.line!r}")
            return tree
        if self.tokens and self.tokens[0][0] == "constant":
            return self.tokens.pop(0)
        return "name", self.name()


def parse(source: str) -> list[tuple]:
    """The syntax tree of a template."""
    body: list[tuple] = []
    opened: list[tuple[str, list]] = []
    for part in _TAGS.split(source):
        if part.startswith("{{"):
            body.append(("value", _Parser(part[2:-2], part).whole()))
        elif not part.startswith("{%"):
            body += [("text", part)] if part else []
        else:
            word, _, rest = part[2:-2].strip().partition(" ")
            if word in ("for", "if", "generation"):
                parser, inner = _Parser(rest, part), []
                if word == "for":
                    name = parser.name()
                    if not parser.take("in"):
                        raise TemplateError(f"'in' is missing in {part!r}")
                    node = ("for", name, parser.whole(), inner)
                else:
                    node = ("if", parser.whole(), inner, []) if word == "if" else ("generation", inner)
                body.append(node)
                opened.append((word, body))
                body = inner
            elif word == "else" and opened and opened[-1][0] == "if" and body is opened[-1][1][-1][2]:
                body = opened[-1][1][-1][3]
            elif opened and word == f"end{opened[-1][0]}":
                body = opened.pop()[1]
            else:
                raise TemplateError(f"{part!r} is out of place")
    if opened:
        raise TemplateError(f"{opened[-1][0]!r} is never closed")
    return body


_OPERATORS = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b}


def fold(tree: tuple, filters: Mapping[str, Callable]) -> tuple:
    """An expression with its constant parts worked out."""
    kind, *rest = tree
    if kind in ("constant", "name"):
        return tree
    parts = [fold(x, filters) if isinstance(x, tuple) else x for x in rest]
    if kind != "field" and all(x[0] == "constant" for x in parts if isinstance(x, tuple)):
        return "constant", _closure((kind, *parts), filters)({})
    return (kind, *parts)


def _closure(tree: tuple, filters: Mapping[str, Callable]) -> Expression:
    kind, *rest = tree
    if kind == "constant":
        return lambda names, value=rest[0]: value
    if kind == "name":
        return lambda names, name=rest[0]: names.get(name)
    first = _closure(rest[0], filters)
    if kind == "field":
        return lambda names, name=rest[1]: value.get(name) if isinstance(value := first(names), Mapping) else None
    if kind == "not":
        return lambda names: not first(names)
    if kind == "filter":
        if rest[1] not in filters:
            raise TemplateError(f"there is no filter {rest[1]!r}")
        return lambda names, change=filters[rest[1]]: change(first(names))
    second = _closure(rest[1], filters)
    if kind == "and":
        return lambda names: first(names) and second(names)
    if kind == "or":
        return lambda names: first(names) or second(names)
    return lambda names, apply=_OPERATORS[kind]: apply(first(names), second(names))


def _body(nodes: list[tuple], filters: Mapping[str, Callable]) -> Callable[[dict, Output], None]:
    steps: list[Callable[[dict, Output], None]] = []
    text = ""
    for kind, *rest in [*nodes, ("end",)]:
        value = fold(rest[0], filters) if kind in ("value", "if") else ("constant", rest[0]) if kind == "text" else ("",)
        if kind in ("text", "value") and value[0] == "constant":  # neighbouring constants become one text
            text += "" if value[1] is None else str(value[1])
            continue
        if text:
            steps.append(lambda names, out, text=text: out.write(text))
            text = ""
        if kind == "value":
            steps.append(lambda names, out, of=_closure(value, filters): out.write(of(names)))
        elif kind == "if" and value[0] == "constant":
            steps.append(_body(rest[1] if value[1] else rest[2], filters))
        elif kind == "if":
            steps.append(partial(_choose, _closure(value, filters), _body(rest[1], filters), _body(rest[2], filters)))
        elif kind == "for":
            steps.append(partial(_repeat, rest[0], _closure(fold(rest[1], filters), filters), _body(rest[2], filters)))
        elif kind == "generation":
            steps.append(partial(_generate, _body(rest[0], filters)))

    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return run


def _choose(test, then, other, names, out):
    (then if test(names) else other)(names, out)


def _repeat(name, values, body, names, out):
    for value in values(names) or ():
        body({**names, name: value}, out)


def _generate(body, names, out):
    start = out.length
    body(names, out)
    out.generated.append((start, out.length))


def compile_template(source: str, filters: Mapping[str, Callable] | None = None) -> Callable[..., Output]:
    """A function that renders the template with the names it is given."""
    run = _body(parse(source), {"trim": lambda x: (x or "").strip(), **(filters or {})})

    def render(**names) -> Output:
        out = Output()
        run(names, out)
        return out

    return render
