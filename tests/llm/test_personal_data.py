import hashlib
import random
import re

from crimelens.llm import personal_data
from crimelens.llm.personal_data import find_personal_data, personal_data_digest

SCHEMA = "doc_id long, text string"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def by_hand(text):
    out = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(out)]


# Made-up fragments; the card numbers are the public test numbers of payment systems.
PIECES = [
    "a.b+c@mail-1.example.org", "x@y", "x@y.z.", "@", "a@b.c@d.e", "10.0.0.1", "300.1.1.1", "1.2.3.4.5.6.7.8", "1.2.3", "4111 1111 1111 1111",
    "5500-0000-0000-0004", "4111111111111112", "378282246310005", "+49 (30) 1234-5678", "+1", "+1.", "+44 20 7946 0958 ", " ", "-", ".", "7", "0",
    "é", "😀", "\n", "word", "(", "+", "%", "  ",
]


def test_base_spans_equal_those_of_plain_patterns(spark):
    rng = random.Random(11)
    rows = [(i, "".join(rng.choices(PIECES, k=rng.randrange(12)))) for i in range(3000)]
    found = personal_data_digest(find_personal_data(spark.createDataFrame(rows, SCHEMA))).collect()
    texts = dict(rows)
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        want = by_hand(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (texts[r.doc_id], want, r.spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in want) for k in PATTERNS]
        assert set(want) <= set(r.spans.split(",")) | {""}


def test_a_written_out_address_is_found_beside_the_base(spark):
    text = "mail jane [at] example [dot] org or joe@example.org"
    row = find_personal_data(spark.createDataFrame([(1, text)], SCHEMA)).first()
    assert [s.span for s in row.base] == ["joe@example.org"]
    assert [s.span for s in row.further] == ["jane [at] example [dot] org"]


def test_a_kind_that_is_rare_among_numbers_keeps_its_spans(spark, monkeypatch):
    # Made-up texts: many plain numbers, most of them no card numbers, and a single written-out address.
    monkeypatch.setattr(personal_data, "TRAINING_CANDIDATES", 100)
    rng = random.Random(3)
    rows = [(i, f"order {rng.randrange(10**12, 10**16)} sent") for i in range(1, 600)]
    for doc in (0, 1000, 1001):
        docs = spark.createDataFrame([*rows, (doc, "mail jane [at] example [dot] org")], SCHEMA)
        found = find_personal_data(docs).where(f"doc_id = {doc}").first()
        assert [s.span for s in found.further] == ["jane [at] example [dot] org"]


def test_a_valid_card_number_stays_beside_plain_numbers(spark):
    # Made-up texts around the public test number of a payment system.
    rng = random.Random(5)
    card = (0, "4111 1111 1111 1111 22")
    orders = [(i, f"order {rng.randrange(10**15, 10**16)} sent") for i in range(1, 600)]
    for rows in ([card], [card, *orders]):
        found = find_personal_data(spark.createDataFrame(rows, SCHEMA)).where("doc_id = 0").first()
        assert [s.span for s in found.further] == ["4111 1111 1111 1111"]


def with_check_digit(digits):
    return next(digits + d for d in "0123456789" if luhn(digits + d))


def test_a_mistyped_card_number_is_found_by_its_context_in_any_partitioning(spark):
    # Made-up numbers: valid ones after "card", where one in fifty has a wrong digit, and plain order numbers.
    rng = random.Random(9)
    rows, wrong = [], set()
    for i in range(1500):
        number = with_check_digit(f"4{rng.randrange(10**14):014}")
        if i % 50 == 7:
            wrong.add(i)
            number = number[:-1] + str((int(number[-1]) + 1) % 10)
        rows.append((i, f"paid by card {number[:4]} {number[4:8]} {number[8:12]} {number[12:]}"))
    rows += [(i, f"order {rng.randrange(10**15, 10**16)} sent") for i in range(1500, 3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    results = []
    for parts in (1, 7):
        found = find_personal_data(docs.repartition(parts)).where("size(further) > 0").collect()
        results.append({r.doc_id: [s.span for s in r.further] for r in found})
    assert results[0] == results[1] and set(results[0]) == wrong


def test_odd_rows(spark):
    long = "1" * 300_000 + " a@b.co"
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, long, 0), (4, "a@b.co", 0), (4, "a@b.co", 0)], SCHEMA + ", row int")
    found = personal_data_digest(find_personal_data(docs)).collect()
    assert sorted((r.doc_id, r.spans) for r in found) == [(1, ""), (2, ""), (3, "email:300001:300007"), (4, "email:0:6"), (4, "email:0:6")]
    assert find_personal_data(docs.limit(0)).collect() == []
