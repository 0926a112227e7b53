"""Personal data in texts made up for these tests; all names, numbers and addresses are invented."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlens.llm import personal_data as pd

from .conftest import prose

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def by_patterns(text):
    """The same finds by the patterns as they are written down."""
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m.group() if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
            fits = (True, all(int(p) <= 255 for p in m.group().split(".")) if kind == 1 else True, 12 <= len(digits) <= 19 and luhn, 9 <= len(digits) <= 15)
            if fits[kind]:
                out.append((m.start(), kind, m.end()))
    return sorted(out)


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="0123456789.+-() @aZé\n", max_size=60))
def test_plain_finds_equal_the_patterns(text):
    assert pd.plain_spans(text) == by_patterns(text)


def _private(seed):
    pick = random.Random(seed)
    n = lambda k: "".join(str(pick.randrange(10)) for _ in range(k))
    return [
        f"{pick.choice(['ann', 'li', 'joao'])}.{n(2)}@mail{n(1)}.example.com",
        f"{pick.randrange(1, 256)}.{pick.randrange(256)}.{pick.randrange(256)}.{pick.randrange(256)}",
        f"+1 ({n(3)}) 555-{n(4)}",
        "4000 0000 0000 0002",
    ]


@pytest.fixture(scope="module")
def chain(make_docs):
    rows = [(i, f"{prose(i, 12)} {_private(i)[i % 4]} {prose(i + 1, 12)}") for i in range(200)]
    rows += [(1000 + i, f"{prose(i, 12)} version {i}.{i % 7} of {i} pages {prose(i + 1, 12)}") for i in range(100)]
    return pd.learn_personal_data(make_docs(rows))


def test_other_spellings_are_added(chain):
    """Held-out passages in which a phone number has no plus sign and an address no at sign."""
    texts, hidden = [], []
    for i in range(300, 400):
        mail, _, phone, _ = _private(i)
        hidden.append(phone[1:] if i % 2 else mail.replace("@", " (at) "))
        texts.append(f"{prose(i, 12)} {hidden[-1]} {prose(i + 1, 12)}")
    found = pd.added_spans(chain, texts, list(map(pd.plain_spans, texts)))
    assert sum(h in [t[a:b] for a, _, b in f] for t, h, f in zip(texts, hidden, found)) >= 90
    clean = [f"{prose(i, 12)} version {i}.{i % 9} of {i} pages and 12 copies {prose(i, 12)}" for i in range(400, 500)]
    assert not any(pd.added_spans(chain, clean, [[] for _ in clean]))


def test_every_row_keeps_its_plain_finds(make_docs, odd_rows, chain):
    rows = [*odd_rows, (20, "a@b.cc@d.ee 1.2.3.4.5.6.7.8 é+49 (30) 555-01234"), (21, "7" * 2_000), (22, "a" * 200_000 + "@x.org")]
    found = pd.find_personal_data(make_docs(rows), chain).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        plain = by_patterns(texts[r.doc_id] or "") if r.doc_id != 22 else [(0, 0, 200_006)]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for _, kind, _ in plain) for k in range(4)]
        assert set(filter(None, pd.written(plain).split(","))) <= set(r.spans.split(","))
    assert pd.find_personal_data(make_docs([]), pd.learn_personal_data(make_docs([]))).count() == 0
