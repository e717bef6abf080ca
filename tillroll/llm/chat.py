"""Format conversations with a small template language.

A template is text with ``{{ expression }}`` and these blocks::

    {% for message in messages %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}

What a generation block renders is marked as text to learn from. Expressions have
string literals, names, ``name.key``, ``+``, ``==``, ``!=``, ``not``, ``and``,
``or``, brackets and the filters ``| mark``, ``| mark_line``, ``| trim``. A name
reaches only the values it is given, and no attribute or function of Python.

The source is parsed into a syntax tree, parts without names are computed once,
and the tree becomes nested Python functions.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import map_batches

# Texts are written with these marks escaped, so that control strings stand only between turns.
_MARKS = {"\\": "\\\\", "<": "\\l"}
_LINE_MARKS = _MARKS | {"\n": "\\n"}
_UNMARKED = {"\\": "\\", "l": "<", "n": "\n"}
TURNS = (
    "{% for message in messages %}"
    "<turn>{{ message.role | mark_line }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | mark }}{% endgeneration %}"
    "{% else %}{{ message.text | mark }}{% endif %}"
    "</turn>\n{% endfor %}"
)


def mark(text: str) -> str:
    """Escape what could be taken for a control string."""
    return text.translate(str.maketrans(_MARKS))


def mark_line(text: str) -> str:
    return text.translate(str.maketrans(_LINE_MARKS))


def unmark(text: str) -> str:
    """The text that :func:`mark` or :func:`mark_line` was given."""
    return re.sub(r"\\(.)", lambda m: _UNMARKED[m[1]], text)


FILTERS: dict[str, Callable[[str], str]] = {"mark": mark, "mark_line": mark_line, "trim": str.strip}


class TemplateError(ValueError):
    """The template is not well formed."""


class Output:
    """Rendered pieces and the code-point spans of generated text."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


# Syntax tree: tuples whose first item names the kind of node.
_PARTS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKENS = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|([A-Za-z_]\w*)|(==|!=|[().|+]))")
_ESCAPES = {"n": "\n", "t": "\t"}


def _literal(token: str) -> str:
    return re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.DOTALL)


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, source: str) -> None:
        self.tokens: list[tuple[str, str]] = []
        at = 0
        while source[at:].strip():
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:].strip()!r}")
            kind = ("text", "name", "sign")[found.lastindex - 1]
            self.tokens.append((kind, found[found.lastindex]))
            at = found.end()
        self.at = 0

    def parse(self) -> tuple:
        node = self._either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def _take(self, *values: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] != "text" and self.tokens[self.at][1] in values:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def _name(self) -> str:
        if self.at >= len(self.tokens) or self.tokens[self.at][0] != "name":
            raise TemplateError("a name is missing")
        self.at += 1
        return self.tokens[self.at - 1][1]

    def _either(self) -> tuple:
        node = self._both()
        while self._take("or"):
            node = ("or", node, self._both())
        return node

    def _both(self) -> tuple:
        node = self._negated()
        while self._take("and"):
            node = ("and", node, self._negated())
        return node

    def _negated(self) -> tuple:
        return ("not", self._negated()) if self._take("not") else self._compared()

    def _compared(self) -> tuple:
        node = self._joined()
        while sign := self._take("==", "!="):
            node = (sign, node, self._joined())
        return node

    def _joined(self) -> tuple:
        node = self._filtered()
        while self._take("+"):
            node = ("+", node, self._filtered())
        return node

    def _filtered(self) -> tuple:
        node = self._value()
        while self._take("|"):
            name = self._name()
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            node = ("filter", name, node)
        return node

    def _value(self) -> tuple:
        if self._take("("):
            node = self._either()
            if not self._take(")"):
                raise TemplateError("a bracket is not closed")
            return node
        if self.at < len(self.tokens) and self.tokens[self.at][0] == "text":
            self.at += 1
            return ("constant", _literal(self.tokens[self.at - 1][1]))
        node = ("name", self._name())
        while self._take("."):
            node = ("key", node, self._name())
        return node


def parse(source: str) -> tuple:
    """The syntax tree of a template."""
    root: list[tuple] = []
    # Each open block: its words, its finished branches, the nodes of the current one.
    opened: list[tuple[list[str], list, list]] = []
    nodes, at = root, 0
    for part in _PARTS.finditer(source):
        if part.start() > at:
            nodes.append(("write", ("constant", source[at : part.start()])))
        at = part.end()
        if part[1] is not None:
            nodes.append(("write", _Expression(part[1]).parse()))
            continue
        word, _, rest = part[2].strip().partition(" ")
        if word == "for":
            names = rest.split()
            if len(names) < 3 or names[1] != "in":
                raise TemplateError("a loop is written: for name in expression")
            opened.append((["for", names[0]], [_Expression(rest.split(" in ", 1)[1]).parse()], nodes))
            nodes = []
        elif word in ("if", "generation"):
            opened.append(([word], [_Expression(rest).parse()] if word == "if" else [], nodes))
            nodes = []
        elif word in ("elif", "else") and opened and opened[-1][0][0] == "if":
            opened[-1][1].extend([("block", nodes), _Expression(rest).parse() if word == "elif" else ("constant", "else")])
            nodes = []
        elif opened and word == "end" + opened[-1][0][0]:
            kind, told, outer = opened.pop()
            outer.append((kind[0], *kind[1:], *told, ("block", nodes)))
            nodes = outer
        else:
            raise TemplateError(f"unexpected block {part[2].strip()!r}")
    if opened:
        raise TemplateError(f"a block {opened[-1][0][0]!r} is not closed")
    if source[at:]:
        root.append(("write", ("constant", source[at:])))
    return ("block", root)


_VALUES: dict[str, Callable] = {
    "or": lambda a, b: a or b,
    "and": lambda a, b: a and b,
    "not": lambda a: not a,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b,
}


def fold(node: tuple) -> tuple:
    """The tree with everything computed that depends on no name, and neighbouring texts joined."""
    kind = node[0]
    if kind == "block":
        out: list[tuple] = []
        for child in map(fold, node[1]):
            if child[0] == "block":
                out += child[1]
            elif out and child[0] == out[-1][0] == "write" and child[1][0] == out[-1][1][0] == "constant":
                out[-1] = ("write", ("constant", str(out[-1][1][1]) + str(child[1][1])))
            else:
                out.append(child)
        return ("block", out)
    node = tuple(fold(x) if isinstance(x, tuple) else x for x in node)
    if kind == "filter" and node[2][0] == "constant":
        return ("constant", FILTERS[node[1]](node[2][1]))
    if kind in _VALUES and all(x[0] == "constant" for x in node[1:]):
        return ("constant", _VALUES[kind](*(x[1] for x in node[1:])))
    if kind == "if":
        branches: list[tuple] = []
        for condition, block in zip(node[1::2], node[2::2], strict=True):
            if condition[0] != "constant" or condition[1]:
                branches += [condition, block]
            if condition[0] == "constant" and condition[1]:
                break
        if not branches:
            return ("block", [])
        return branches[1] if branches[0][0] == "constant" else ("if", *branches)
    return node


def _value(node: tuple) -> Callable[[dict], object]:
    kind = node[0]
    if kind == "constant":
        return lambda names: node[1]
    if kind == "name":
        return lambda names: names[node[1]]
    if kind == "key":
        inner = _value(node[1])
        return lambda names: inner(names)[node[2]]
    if kind == "filter":
        change, inner = FILTERS[node[1]], _value(node[2])
        return lambda names: change(inner(names))
    told = [_value(x) for x in node[1:]]
    combine = _VALUES[kind]
    if len(told) == 1:
        return lambda names: combine(told[0](names))
    return lambda names: combine(told[0](names), told[1](names))


def _renderer(node: tuple) -> Callable[[dict, Output], None]:
    kind = node[0]
    if kind == "block":
        steps = [_renderer(x) for x in node[1]]

        def block(names: dict, out: Output) -> None:
            for step in steps:
                step(names, out)

        return block
    if kind == "write":
        value = _value(node[1])
        return lambda names, out: out.write(str(value(names)))
    if kind == "for":
        items, body = _value(node[2]), _renderer(node[3])

        def loop(names: dict, out: Output) -> None:
            for item in items(names):
                body(names | {node[1]: item}, out)

        return loop
    if kind == "generation":
        inner = _renderer(node[1])

        def generation(names: dict, out: Output) -> None:
            start = out.length
            inner(names, out)
            out.spans.append((start, out.length))

        return generation
    branches = [(_value(c), _renderer(b)) for c, b in zip(node[1::2], node[2::2], strict=True)]

    def choose(names: dict, out: Output) -> None:
        for condition, body in branches:
            if condition(names):
                return body(names, out)

    return choose


def compile_template(source: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages (role, text) to the formatted text and its generated spans."""
    render = _renderer(fold(parse(source)))

    def run(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        render({"messages": messages}, out)
        return "".join(out.pieces), out.spans

    return run


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn in a text that the template ``TURNS`` made."""
    turns = []
    for turn in formatted.split("</turn>\n")[:-1]:
        role, _, text = turn.removeprefix("<turn>").partition("\n")
        turns.append((unmark(role), unmark(text)))
    return turns


def format_conversations(conversations: DataFrame, template: str = TURNS) -> DataFrame:
    """(conv_id, formatted, generated) per conversation of ``conversations`` (conv_id, turn, role, text).

    ``generated`` lists the code-point spans to learn from. Turns are in the order of
    ``turn``, null first, then of role and text; repeated rows are repeated turns. A null
    role or text is empty. A conversation becomes one text and so has to fit into a row.
    """
    compile_template(template)
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))

    def change(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        told = [render(messages) for messages in batch.column(1).to_pylist()]
        spans = [[{"start": a, "end": b} for a, b in spans] for _, spans in told]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([text for text, _ in told], pa.string()), pa.array(spans, kind)],
            ["conv_id", "formatted", "generated"],
        )

    schema = "conv_id bigint, formatted string, generated array<struct<start: bigint, end: bigint>>"
    return map_batches(grouped, change, schema)


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns and learned text as digests."""
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def change(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = []
        for conv_id, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            turns = read_turns(text)
            learned = "".join(unmark(text[s["start"] : s["end"]]) for s in spans)
            told = digest("".join(f"{role}\n{said}\n" for role, said in turns))
            rows.append((conv_id, len(turns), told, len(learned), digest(learned), len(text)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    return map_batches(formatted, change, schema)
