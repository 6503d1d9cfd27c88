"""Find and redact secrets: known forms, and strings whose characters look random.

Everything is built from SQL functions, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: A candidate for the entropy test: 20 or more characters of keys and digests, with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}+"
KINDS = ("assign", "access", "hex", "entropy")
#: Candidates that are no secrets: UUIDs, words or numbers joined by signs, examples and alphabets.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"^([A-Za-z]+|[0-9]+)([+/_=-]+([A-Za-z]+|[0-9]+))*[+/_=-]*$",
           r"(?i)example|sample|placeholder|0123456789|abcdefgh")
#: Candidates of one alphabet, and the entropy that about 99 of 100 random strings of 20 of its characters reach.
ALPHABETS = ((r"^[A-Z0-9]+=*$", 3.3), (r"^[a-z0-9]+$", 3.4), (r"^[A-Za-z0-9]+=*$", 3.6))
#: What a text with a secret must hold, quick to look for: 20 characters of keys in a row, or a telling name's end and a sign.
HINTS = (r"^(?:[\w+/=-]{0,19}+[^\w+/=-])*+[\w+/=-]{20}", r"""[DNTYdnty]["']?\x20*[:=]""")
_SPAN = "struct<start: bigint, kind: int, stop: bigint, first: bigint, last: bigint>"


def _literal(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body``, in which ``name`` stands for ``value``, computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _carry(items: str, kind: str, start: str, after: str, item: str, block: int = 256) -> str:
    """SQL for ``item`` of every ``x`` of ``items``, nulls left out; ``s.at`` is ``start``, then ``after`` the one before.

    Each append copies an array, so results are gathered by blocks: the time stays in proportion to the items.
    """
    within = f"""aggregate(b, named_struct('at', t.at, 'out', CAST(array() AS array<{kind}>)),
        (s, x) -> named_struct('at', {after}, 'out', array_append(s.out, {item})))"""
    return _let("m", items, f"""array_compact(flatten(aggregate(
        transform(sequence(0, size(m) div {block}), k -> slice(m, k * {block} + 1, {block})),
        named_struct('at', {start}, 'out', CAST(array() AS array<array<{kind}>>)),
        (t, b) -> {_let("r", within, "named_struct('at', r.at, 'out', array_append(t.out, r.out))")},
        t -> t.out)))""")


def _spans(kind: int, pattern: str, valid: str = "true", text: str = "text", start: str = "named_struct('c', 0L, 'b', 0L)") -> str:
    """SQL for the spans of all matches in ``text`` for which ``valid`` holds; ``x.`1` `` is the match.

    A span has its start and stop in code points and in bytes (first and last), counted on from ``start``.
    """
    p = _literal(pattern)
    return f"""CASE WHEN {text} RLIKE {p} THEN {_carry(
        f"arrays_zip(split({text}, {p}, -1), regexp_extract_all({text}, {p}, 0))", _SPAN, start,
        "named_struct('c', s.at.c + length(x.`0`) + coalesce(length(x.`1`), 0), "
        "'b', s.at.b + octet_length(x.`0`) + coalesce(octet_length(x.`1`), 0))",
        f"""CASE WHEN x.`1` IS NOT NULL AND {valid} THEN named_struct(
            'start', s.at.c + length(x.`0`), 'kind', {kind}, 'stop', s.at.c + length(x.`0`) + length(x.`1`),
            'first', s.at.b + octet_length(x.`0`), 'last', s.at.b + octet_length(x.`0`) + octet_length(x.`1`)) END""")}
        ELSE CAST(array() AS array<{_SPAN}>) END"""


def _between(pattern: str) -> str:
    """SQL for the stretches of ``text`` between matches of ``pattern``, each with the place ``at`` which it starts."""
    p = _literal(pattern)
    return _carry(f"arrays_zip(split(text, {p}, -1), regexp_extract_all(text, {p}, 0))",
                  "struct<text: string, at: struct<c: bigint, b: bigint>>", "named_struct('c', 0L, 'b', 0L)",
                  "named_struct('c', s.at.c + length(x.`0`) + coalesce(length(x.`1`), 0), "
                  "'b', s.at.b + octet_length(x.`0`) + coalesce(octet_length(x.`1`), 0))",
                  "named_struct('text', x.`0`, 'at', s.at)")


def entropy(text: str, window: int) -> str:
    """SQL for the highest Shannon entropy, in bits a character, of any ``window`` characters in a row.

    The window slides by one character: only the counts of the one that leaves and the one that
    enters change, and with them the running sum of count * log2(count).
    """
    def count(char: str, first: str, size: str) -> str:
        return f"size(filter(slice(c, {first}, {size}), y -> y = {char}))"

    def gain(n: str) -> str:
        return f"({n} * log2({n}) - if({n} > 1, ({n} - 1) * log2({n} - 1), 0))"

    left = count("c[i - 1]", "i", str(window))
    entered = f"(1 + {count(f'c[i + {window} - 1]', 'i + 1', str(window - 1))})"
    start = f"aggregate(array_distinct(slice(c, 1, {window})), 0D, (t, x) -> t + {count('x', '1', str(window))} * log2({count('x', '1', str(window))}))"
    return f"""aggregate(transform(array(split({text}, '')), c -> aggregate(
        CASE WHEN size(c) > {window} THEN sequence(1, size(c) - {window}) ELSE CAST(array() AS array<int>) END,
        named_struct('sum', {start}, 'least', {start}),
        (s, i) -> named_struct('sum', s.sum - {gain(left)} + {gain(entered)},
                               'least', least(s.least, s.sum - {gain(left)} + {gain(entered)})),
        s -> log2({window}) - s.least / {window})), 0D, (t, x) -> x)"""


def secret_spans(window: int = 20, hex_bits: float = 3.0, other_bits: float = 3.8,
                 allowed: tuple[str, ...] = ALLOWED, alphabets: tuple[tuple[str, float], ...] = ALPHABETS) -> Column:
    """Spans of secrets in column ``text``, by start and kind (a position in KINDS); none for a null text.

    Kinds are values assigned to a telling name (6 characters or more), access keys, long lower-case hex
    strings, and other candidates in which ``window`` characters in a row reach ``hex_bits`` (hex digits
    only), the bits of the first of ``alphabets`` that matches, or else ``other_bits`` of entropy each.
    Candidates are looked for between assigned values; those that hold one of the other kinds or match an
    ``allowed`` pattern are left out before their entropy is computed. The time grows with the length of
    the text, however many secrets it holds.
    """
    no = " AND ".join(f"NOT x.`1` RLIKE {_literal(p)}" for p in (ACCESS, HEX, *allowed))
    limits = " ".join(f"WHEN x.`1` RLIKE {_literal(p)} THEN {b}D" for p, b in ((r"^[0-9a-fA-F]+$", hex_bits), *alphabets))
    bits = f"CASE {limits} ELSE {other_bits}D END"
    base = [_spans(0, ASSIGN, f"length(regexp_extract(x.`1`, {_literal(ASSIGN)}, 2)) >= 6"), _spans(1, ACCESS), _spans(2, HEX)]
    random = _spans(3, CANDIDATE, f"{no} AND {entropy('x.`1`', window)} >= {bits}", "p.text", "p.at")
    hints = " OR ".join(f"text RLIKE {_literal(p)}" for p in HINTS)
    return F.expr(f"""CASE WHEN {hints} THEN array_sort(concat({', '.join(base)}, CASE WHEN text RLIKE {_literal(CANDIDATE)}
        THEN flatten(transform({_between(ASSIGN)}, p -> {random})) ELSE CAST(array() AS array<{_SPAN}>) END))
        ELSE CAST(array() AS array<{_SPAN}>) END""")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` (see :func:`secret_spans`) for every document; a null text has none."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", secret_spans().alias("secrets"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; other texts and all columns stay as they are.

    ``n_chars`` follows the new text if there is such a column.
    """
    name = "_secrets"
    while name in docs.columns:
        name = f"_{name}"
    kept = docs.withColumn(name, secret_spans())
    pieces = _carry(f"`{name}`", "string", "0L", "greatest(s.at, x.last)",
                    f"CASE WHEN x.first >= s.at THEN concat(CAST(substring(bytes, int(s.at + 1), int(x.first - s.at)) AS string), '{mark}') END")
    rest = f"CAST(substring(bytes, int(array_max(transform(`{name}`, x -> x.last)) + 1)) AS string)"
    text = F.expr(f"""CASE WHEN size(`{name}`) > 0
        THEN {_let("bytes", "CAST(text AS binary)", f"concat(array_join({pieces}, ''), {rest})")} ELSE text END""")
    kept = kept.withColumn("text", text)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.expr(f"if(size(`{name}`) > 0, length(text), n_chars)")
                               .cast(docs.schema["n_chars"].dataType))
    return kept.select(*[kept[f"`{c}`"] for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many secrets of each known form it holds, and where all of them are."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    names = ", ".join(f"'{k}'" for k in KINDS)

    def joined(spans: str) -> str:
        return f"array_join(transform({spans}, x -> concat_ws(':', array({names})[x.kind], x.start, x.stop)), ',')"

    return found.select(
        "doc_id", *[F.expr(f"size(filter(secrets, x -> x.kind = {i}))").cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS[:3])],
        F.expr(f"sha2({joined('filter(secrets, x -> x.kind < 3)')}, 256)").alias("base_sha256"),
        F.expr(joined("secrets")).alias("spans"))
