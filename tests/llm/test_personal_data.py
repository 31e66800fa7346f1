import hashlib
import re

from vitrine.llm import personal_data as p


def expected(text):
    """The base kinds by plain regular expressions over the whole text."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    spans = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(x) for x in digits(m[0])][::-1]
        if 14 <= len(d) <= 19 and (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0:
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(spans)


# Made-up texts.
ODD = ["a@b.c@d.e @x.y a@b a.b@c..d x@y.z.", "1.2.3.4.5.6.7.8 999.1.1.1 001.02.3.4", "+1 (389) 555-5010 ++49 30 1234567 8+1+2+33 444 555 66",
       "4111 1111 1111 1111 4111-1111-1111-1111 4111  1111", "é😀 me@mail.example.com 4111111111111111 +12345678901", "1.2.3.4 4111 1111 1111 1111.2.3.4", ""]


def test_base_kinds_equal_plain_patterns(texts):
    for text in [*texts.values(), *ODD]:
        assert [x for x in p.find_personal(text) if x[1] < 4] == expected(text), text[:200]


def test_added_kinds():
    found = lambda text: [(p.KINDS[k], text[a:b]) for a, k, b in p.find_personal(text) if k > 3]
    assert found("see https://me:pw@site.example.com/x.") == [("url", "https://me:pw@site.example.com/x")]
    assert found("IBAN DE89 3704 0044 0532 0130 00 or account no: 12345678") == [("account", "DE89 3704 0044 0532 0130 00"), ("account", "12345678")]
    assert found("on account of this, iban DE00 1111 2222 3333") == []


def test_odd_rows(make):
    rows = p.scan_personal(make((1, None), (2, ""), (None, "a@b.cd"), (3, "a@b.cd"), (3, "a@b.cd"))).collect()
    assert sorted((r.doc_id or 0, r.n_email, r.spans) for r in rows) == [(0, 1, "email:0:6"), (1, 0, ""), (2, 0, ""), (3, 1, "email:0:6"), (3, 1, "email:0:6")]
    assert next(r for r in rows if r.doc_id == 1).base_sha256 == hashlib.sha256(b"").hexdigest()
    assert p.scan_personal(make((1, "x")).limit(0)).count() == 0


def test_long_words_with_many_schemes():
    # Made-up addresses without white space, 1 MB each; the last kind has no host at all.
    for text, count in (("ab://b.c/" * 110_000, 1), ("ab://" * 200_000 + "x@b.c", 1), ("ab://" * 200_000, 0)):
        assert len([x for x in p.find_personal(text) if x[1] == 4]) == count
    assert [(a, b) for a, k, b in p.find_personal("xy://http://a.b/c.") if k == 4] == [(5, 17)]
