"""Pseudonyms keep the format, link equal values and can be restored. All values are made up for the test."""

import datetime as dt
import re

from tidyload.llm.pseudonyms import pseudonymize, pseudonymous_documents

TEXTS = {
    1: "Ask jo.doe-7@mail.example.com or jo.doe-7@mail.example.com, é 10.0.255.7!", 2: None, 3: "",
    4: "card 4539 1488 0343 6467, card 4539148803436467; not a card: 4539148803436468",
    5: "born 1984-02-29, not 2023-02-30 or 1850-01-01", 6: "+1 (229) 555-4838 or 229-555-4838", 7: "10.0.255.7 and 300.1.1.1",
    8: "x " * 50_000 + "a@b.co", 9: "version 2.0.1, 12 items @ 5", 10: "1.2.3.4.5 and 2020-01-01-5"}


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0


def test_formats_links_and_round_trip(spark):
    docs = spark.createDataFrame([(k, v, "c") for k, v in TEXTS.items()], "doc_id long, text string, before string")
    new = pseudonymize(docs, "it's a key")
    got = {r.doc_id: r.text for r in new.collect()}
    assert new.columns == docs.columns
    assert {r.doc_id: r.text for r in pseudonymize(new, "it's a key", restore=True).collect()} == TEXTS
    assert all(got[i] == TEXTS[i] for i in (2, 3, 9, 10)) and all(got[i] != TEXTS[i] for i in (1, 4, 5, 6, 7, 8))
    emails = re.findall(r"\S+@mail.example.com", got[1])
    assert len(emails) == 2 and emails[0] == emails[1] and re.fullmatch(r"[a-z]{2}\.[a-z]{3}-\d@.*", emails[0])
    assert re.search(r"[\d.]+", got[7])[0] == re.search(r"[\d.]+(?=!)", got[1])[0] and got[7].endswith(" and 300.1.1.1")
    cards = re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4}), card (\d{16}); not a card: 4539148803436468", got[4]).groups()
    assert all(luhn(c) for c in cards)
    date = re.fullmatch(r"born (\S+), not 2023-02-30 or 1850-01-01", got[5])[1]
    assert dt.date.fromisoformat(date).year in range(1901, 2100)
    phones = re.fullmatch(r"\+1 \((\d{3})\) (\d{3}-\d{4}) or (\d{3})-(\d{3}-\d{4})", got[6]).groups()
    assert phones[:2] == phones[2:]
    assert {r.text for r in pseudonymize(docs, "other").where("doc_id = 1").collect()} != {got[1]}


def test_permutation_of_dates(spark):
    days = spark.range(3000).selectExpr("id AS doc_id", "CAST(date_add(DATE'1999-01-01', int(id)) AS string) AS text")
    got = [r.text for r in pseudonymize(days, "k").collect()]
    assert len(set(got)) == 3000 and all(dt.date.fromisoformat(d) for d in got)


def test_query(spark, data_dir):
    rows = pseudonymous_documents(spark, f"{data_dir}/sf0.01").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    assert len(rows) == len(texts) and any(r.changed for r in rows)
    for r in rows:
        for email in re.findall(r"[\w.]+\d@\w+\.example\.com", texts[r.doc_id] or ""):
            assert email not in r.text
        assert r.changed or r.text == texts[r.doc_id]
