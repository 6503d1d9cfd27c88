"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

Each value is permuted within its format by a Feistel network, so equal values get equal pseudonyms
in all documents and the holder of the key can restore them. Everything is built from SQL functions,
so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROUNDS = 8
#: What may be personal: e-mail and IPv4 addresses, ISO dates, North American phone and payment card numbers.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])"
DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
PHONE = r"(?<![0-9])(?:\+1[ .-]?)?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-]?[0-9]{4}(?![0-9])"
CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
ANY = "|".join((EMAIL, ADDRESS, DATE, PHONE, CARD))


def _digest(key: str, what: str, turn: str, value: str) -> str:
    return f"sha2(concat_ws('|', {key}, '{what}', {turn}, {value}), 256)"


def _turns(restore: bool) -> str:
    return f"sequence({_ROUNDS}, 1)" if restore else f"sequence(1, {_ROUNDS})"


def _numbers(key: str, what: str, left: str, right: str, a: int, b: int, restore: bool, result: str) -> str:
    """SQL that permutes the pair (left < a, right < b) and passes it on as ``s.l`` and ``s.r``."""
    sign = "-" if restore else "+"

    def draw(other: str) -> str:
        return f"CAST(conv(substring({_digest(key, what, 'k', other)}, 1, 14), 16, 10) AS bigint)"

    return f"""aggregate({_turns(restore)}, named_struct('l', CAST({left} AS bigint), 'r', CAST({right} AS bigint)), (s, k) ->
        CASE WHEN k % 2 = 1 THEN named_struct('l', pmod(s.l {sign} {draw('s.r')}, {a}L), 'r', s.r)
        ELSE named_struct('l', s.l, 'r', pmod(s.r {sign} {draw('s.l')}, {b}L)) END, s -> {result})"""


def _characters(key: str, what: str, value: str, restore: bool) -> str:
    """SQL that permutes letters and digits of a string, each within its kind; other characters stay."""
    sign = "-" if restore else "+"

    def moved(part: str, other: str) -> str:
        step = f"CAST(conv(substring({_digest(key, what, 'k', f'{other}, CAST(i DIV 16 AS string)')}, i % 16 * 4 + 1, 4), 16, 10) AS int)"
        kinds = " ".join(f"WHEN c BETWEEN '{a}' AND '{z}' THEN char({ord(a)} + pmod(ascii(c) - {ord(a)} {sign} {step}, {n}))"
                         for a, z, n in (("0", "9", 10), ("a", "z", 26), ("A", "Z", 26)))
        return f"array_join(transform(split({part}, ''), (c, i) -> CASE {kinds} ELSE c END), '')"

    half = f"int(length({value}) / 2)"
    return f"""aggregate({_turns(restore)}, named_struct('l', substring({value}, 1, {half}), 'r', substring({value}, {half} + 1)), (s, k) ->
        CASE WHEN k % 2 = 1 THEN named_struct('l', {moved('s.l', 's.r')}, 'r', s.r)
        ELSE named_struct('l', s.l, 'r', {moved('s.r', 's.l')}) END, s -> concat(s.l, s.r))"""


def _luhn(digits: str, last: int) -> str:
    """SQL for the weighted digit sum; ``last`` is 1 if the check digit is among the digits."""
    return f"""aggregate(transform(split(reverse({digits}), ''), (c, i) -> int(c) * (1 + (i + 1 - {last}) % 2)), 0L,
        (t, x) -> t + x DIV 10 + x % 10)"""


def _pseudonym(m: str, key: str, restore: bool) -> str:
    """SQL for the pseudonym of a match; a value that its format's rules refuse stays as it is."""
    def digits(of: str) -> str:
        return f"regexp_replace({of}, '[^0-9]', '')"

    octets = f"transform(split({m}, '[.]'), o -> int(o))"
    address = _numbers(key, "address", f"o[0] * 256 + o[1]", "o[2] * 256 + o[3]", 65536, 65536, restore,
                       "concat_ws('.', s.l DIV 256, s.l % 256, s.r DIV 256, s.r % 256)")
    # 1901-2099 has 72684 = 108 * 673 days
    date = _numbers(key, "date", "d DIV 673", "d % 673", 108, 673, restore,
                    "CAST(date_add(DATE'1901-01-01', int(s.l * 673 + s.r)) AS string)")
    # area and exchange codes run from 200 to 999
    national = f"right({digits(m)}, 10)"
    phone = _numbers(key, "phone", f"(int(substring({national}, 1, 3)) - 200) * 800 + int(substring({national}, 4, 3)) - 200",
                     f"int(right({national}, 4))", 640000, 10000, restore,
                     "concat(200 + s.l DIV 800, 200 + s.l % 800, lpad(s.r, 4, '0'))")
    body = f"substring({m}, 1, length({m}) - 1)"
    card = _characters(key, "card", body, restore)

    def once(value: str, name: str, use: str) -> str:
        return f"transform(array({value}), {name} -> {use})[0]"

    def fill(form: str, number: str) -> str:  # puts new digits in the places of the old ones, from the right
        return once(number, "n", f"""array_join(transform(split({form}, ''), (c, i) -> CASE WHEN c BETWEEN '0' AND '9'
            AND length({digits(f'substring({form}, i + 1)')}) <= length(n)
            THEN substring(n, length(n) + 1 - length({digits(f'substring({form}, i + 1)')}), 1) ELSE c END), '')""")

    return f"""CASE
        WHEN {m} LIKE '%@%' THEN concat({_characters(key, 'email', f"substring_index({m}, '@', 1)", restore)}, '@', substring_index({m}, '@', -1))
        WHEN {m} RLIKE '^[0-9]+([.][0-9]+){{3}}$' THEN {once(octets, 'o', f"CASE WHEN forall(o, x -> x < 256) THEN {address} ELSE {m} END")}
        WHEN {m} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN {once(f"datediff(try_to_date({m}, 'yyyy-MM-dd'), DATE'1901-01-01')", 'd',
             f"CASE WHEN d BETWEEN 0 AND 72683 THEN {date} ELSE {m} END")}
        WHEN length({digits(m)}) < 13 THEN {fill(m, phone)}
        WHEN {_luhn(digits(m), 1)} % 10 = 0 THEN {once(card, 'b', f"concat(b, pmod(-{_luhn(digits('b'), 0)}, 10))")}
        ELSE {m} END"""


def pseudonymize(docs: DataFrame, key: str, restore: bool = False) -> DataFrame:
    """The documents with personal values in ``text`` replaced; all columns and other texts stay.

    Valid values are e-mail addresses (the part before the @ is permuted), IPv4 addresses, dates from 1901
    to 2099, North American phone numbers and card numbers with a right check digit; each pseudonym is
    valid in the same format. Values that break their format's rules stay, as do null texts. With
    ``restore``, the same key brings the original values back.
    """
    secret = "'" + key.replace("\\", "\\\\").replace("'", "\\'") + "'"
    text = F.expr(f"""CASE WHEN text RLIKE r'{ANY}' THEN array_join(transform(
        arrays_zip(split(text, r'{ANY}', -1), regexp_extract_all(text, r'{ANY}', 0)),
        x -> concat(x.`0`, CASE WHEN x.`1` IS NULL THEN '' ELSE {_pseudonym('x.`1`', secret, restore)} END)), '') ELSE text END""")
    return docs.withColumn("text", text)


def pseudonymous_documents(spark: SparkSession, folder: str, key: str = "rotate me") -> DataFrame:
    """All documents with personal values replaced, and whether there were any."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", F.col("text").alias("before"))
    return pseudonymize(docs, key).select("doc_id", "text", F.expr("NOT text <=> before").alias("changed"))
