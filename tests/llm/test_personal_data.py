"""Spans of personal data against plain regular expressions and checks in Python."""

from __future__ import annotations

import hashlib
import re

from salesmart.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if ((kind == "ip" and any(int(p) > 255 for p in m[0].split(".")))
                    or (kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits)))
                    or (kind == "phone" and not 9 <= len(digits) <= 15)):
                continue
            out.append((m.start(), rank, m.end(), kind))
    return sorted(out)


# All addresses, numbers and keys below are made up for the test.
TEXTS = [
    None, "", "nothing here", "a@b.co", "é😀 mail jane.doe@mail.example.org, or x@y.z_w@q.org.", "a@b@c.de..f@g.h",
    "ip 10.0.0.1 and 256.1.1.1 then 1.2.3.4.5.6.7.8 or 001.02.3.255 1.2.3", "+1 (555) 010-9999 +49 30 1234 +1 2",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 79927398713 and 5500005555555559 12",
    "4111111111111111" * 3 + " +4111111111111111 - +12 345 67890-", "1" * 20_000, "a" * 5000 + "@", "1-" * 20_000,
    "x@" + "a." * 20_000, "+" * 1000 + "1 2 3 4 5 6 7 8 9 0", "192.168.0.1 " * 2000,
]


def test_base_spans_match_plain_patterns(spark):
    rows = list(enumerate(TEXTS)) + [(3, "a@b.co"), (None, "a@b.co")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    got = {(r.doc_id, r.base_sha256, r.n_email, r.n_ip, r.n_card, r.n_phone)
           for r in personal_data.personal_data(docs).collect()}
    want = set()
    for i, text in rows:
        spans = plain_spans(text)
        listed = ",".join(f"{k}:{a}:{b}" for a, _, b, k in spans)
        want.add((i, hashlib.sha256(listed.encode()).hexdigest(), *(sum(s[3] == k for s in spans) for k in PLAIN)))
    assert got == want


def test_checks_and_context_decide_on_weaker_patterns(spark):
    texts = ["pay to GB82 WEST 1234 5698 7654 32 now", "pay to GB83 WEST 1234 5698 7654 32 now",
             "call (555) 010-1234 today", "room (555) 010-1234 today", "ssn 123-45-6789", "part 123-45-6789",
             'token = "0123456789abcdef0123"', 'commit 0123456789abcdef0123']
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.personal_data(docs).collect()}
    assert got == {0: "iban:7:34", 1: "", 2: "local_phone:5:19", 3: "", 4: "identity:4:15", 5: "",
                   6: "secret:9:29", 7: ""}


def test_secrets_need_no_digit(spark):
    # The pass phrase is made up for the test.
    docs = spark.createDataFrame([(1, "Password: correct-horse-battery-staple"), (2, "see correct-horse-battery-staple")],
                                 "doc_id long, text string")
    assert {r.doc_id: r.spans for r in personal_data.personal_data(docs).collect()} == {1: "secret:10:38", 2: ""}
    assert {r.text for r in personal_data.redacted(docs.where("doc_id = 1")).collect()} == {"Password: [SECRET]"}


def test_redaction_keeps_the_rest(spark):
    rows = [(1, "é mail a@b.co, card 4111 1111 1111 1111.", 5, "en"), (2, None, None, "en"), (3, "plain", 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, kind string")
    got = sorted(map(tuple, personal_data.redacted(docs).collect()))
    assert got == [(1, "é mail [EMAIL], card [CARD].", 28, "en"), (2, None, None, "en"), (3, "plain", 5, None)]


def test_empty_table(spark):
    assert personal_data.personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
