"""Personal data against the plain patterns, and what the random field adds. All data here is made up."""

from __future__ import annotations

import random
import re

from corpus import DOCS, documents, odd_texts, read
from hypothesis import given, settings
from hypothesis import strategies as st

from tessella.llm import jobs, pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def plain(text: str) -> list:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")), "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}
            if good[kind]:
                found.append((kind, *m.span()))
    return sorted(found, key=lambda x: (x[1], list(PLAIN).index(x[0])))


def test_table_equals_plain_patterns(spark, mid_dir):
    docs = read(spark, mid_dir, "documents")
    want = {i: plain(t) for i, t in zip(docs.doc_id, docs.text)}
    for r in jobs.document_personal_data(spark, mid_dir).collect():
        base = [f"{k}:{a}:{b}" for k, a, b in want[r.doc_id]]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == x[0] for x in want[r.doc_id]) for k in PLAIN)
        assert set(base) <= set(r.spans.split(","))  or not base
    assert any(want.values())


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab19.@-+ (é%", max_size=40))
def test_patterns_on_any_text(text):
    assert sorted(pii.find_patterns(text)[0]) == sorted(plain(text))


def test_field_learns_held_out_numbers():
    """Trained on labelled runs, the field tags nearly all words of unseen runs rightly."""
    rng = random.Random(3)

    def run() -> dict:
        d = lambda n: "".join(rng.choices("0123456789", k=n))
        kind = rng.choice(["email", "ip", "card", "phone", "outside"])
        words = {"email": [f"x{d(2)}@mail{d(1)}.example.com"], "ip": [".".join(str(rng.randrange(256)) for _ in range(4))], "card": [d(4) for _ in range(4)], "phone": ["+1", f"({d(3)})", f"555-{d(4)}"], "outside": [d(rng.choice((1, 5)))]}[kind]
        return {"words": words, "tags": [pii.TAGS.index(kind)] * len(words), "before": rng.choice(["call", "the"]), "after": rng.choice(["", "and"])}

    model = pii.ShapeTagger.train([run() for _ in range(400)])
    unseen = [run() for _ in range(300)]
    right = [list(tags) == r["tags"] for r, tags in zip(unseen, model.decode(unseen))]
    assert sum(right) >= 0.97 * len(right)


def test_field_adds_and_never_takes(spark):
    texts = odd_texts() | {100 + i: f"call +1 ({200 + i}) 555-{1000 + i} now or write to a{i}@mail.example.com today" for i in range(60)}
    texts |= {300: "call (212) 555-1234 now", 301: "in 1999 there were 12 of 300", 302: "300.1.2.3 and 4111111111111112 stay out"}
    rows = {r.doc_id: r for r in pii.find_personal_data(documents(spark, texts)).collect()}
    for i, text in texts.items():
        assert [tuple(x) for x in rows[i].base] == plain(text)
        assert {tuple(x) for x in rows[i].base} <= {tuple(x) for x in rows[i].spans}
    assert [tuple(x) for x in rows[300].spans] == [("phone", 5, 19)]
    assert not rows[301].spans and not rows[302].spans
    assert pii.find_personal_data(spark.createDataFrame([], DOCS)).collect() == []
