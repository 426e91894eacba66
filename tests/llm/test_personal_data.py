"""Personal data by anchors against plain patterns. All addresses and numbers are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from quarry.llm.personal import BASE_KINDS, luhn_valid, personal_data, personal_data_report, redact_personal_data

SCHEMA = "doc_id long, text string, found string, kind string"
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_valid(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _plain(text):
    return [(kind, *m.span()) for kind in BASE_KINDS for m in re.finditer(PATTERNS[kind], text or "") if _valid(kind, m[0])]


def _texts():
    rng = random.Random(8)
    parts = ["@", "a", "b.c", "@x.io", "é", " ", ".", "-", "+", "+1", "(", ")", "7", "42", "300", "10.0.0.1", "0", "1.2.3",
             "4111 1111 1111 1111", "5500-0000-0000-0004", "+49 (30) 555-0100", "ann@mail.example", "\n", "😀", "_%", "0" * 12]
    texts = [None, "", "no data", "4111111111111111", "4111111111111112", "x@y", "a@b.c@d.e.f", "1.2.3.4.5.6.7.8.9",
             "000000000000000000000000001.2.3.4", "+1 555 0100 22 .", "7" * 30_000, "a" * 30_000 + "@b.de", "1." * 9_000 + "1"]
    return texts + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(3_000)]


def test_luhn():
    assert luhn_valid("79927398713") and not luhn_valid("79927398710")


def test_report_equals_plain_patterns(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(_texts())]
    docs = spark.createDataFrame([*rows, rows[5]], SCHEMA)
    found = personal_data_report(docs).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        plain = _plain(rows[r.doc_id][1])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in plain)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(p[0] == k for p in plain) for k in BASE_KINDS]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), rows[r.doc_id]
        assert r.spans.startswith(listed)
    assert personal_data_report(docs.limit(0)).collect() == []


def test_announced_identifiers_and_logins(spark):
    texts = {"IBAN: GB82 WEST 1234 5698 7654 32 The end": ["GB82 WEST 1234 5698 7654 32"],
             "IBAN: GB83 WEST 1234 5698 7654 32": [],
             "Konto Nr. 123 456 789 bei": ["123 456 789"], "passport no. C01X00T47, valid": ["C01X00T47"],
             "on account of 12345678 things": [], "account 20": [], "subaccount 12345678": [],
             "account: 4111 1111 1111 1111": ["4111 1111 1111 1111"],
             "see ftp://ann:secret@host/x and http://host/": ["ftp://ann:secret@host"]}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in docs.select("text", personal_data(F.col("text")).alias("found")).collect():
        assert [r.text[s.start:s.end] for s in r.found] == texts[r.text], r


def test_redaction(spark):
    docs = spark.createDataFrame([("Ask ann@mail.example or +49 30 555 0100 😀!", 1), (None, 2), ("", 3), ("plain", 4),
                                  ("ftp://a:b@host.example/x", 5)], "text string, found int")
    assert {r.found: r.text for r in redact_personal_data(docs).collect()} == {
        1: "Ask [email] or [phone] 😀!", 2: None, 3: "", 4: "plain", 5: "[address]/x"}
