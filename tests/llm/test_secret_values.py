"""Which part of a text counts as the value of a credential. All credentials are made up for these tests."""

import itertools
import math
import random
import time

import pytest

from orchard.llm.secret_scans import DATE, KEYBOARD_ROWS, LEET, RANKS, _masked, find_secrets, guesses_log10, mask_secrets


def masked(text):
    return _masked(text, find_secrets(text), "*")


def test_values_that_go_on_after_a_pattern_are_masked_whole():
    text = "password: Tr0ub4dor&3xK9#qL2 and more"
    assert [(text[a:b], kind) for a, b, kind in find_secrets(text)] == [("password: Tr0ub4dor", "assign"), ("Tr0ub4dor&3xK9#qL2", "guess")]
    assert masked(text) == "* and more"
    assert [kind for _, _, kind in find_secrets("password: Tr0ub4dorx3xK9")] == ["assign"]


def test_values_have_no_length_limit_and_may_hold_any_sign():
    long = "xK9$mQ2vLp" * 3 + "".join(chr(33 + i * 37 % 90) for i in range(400)).translate(dict.fromkeys(map(ord, "\"'`@\\")))
    assert masked(f"pwd is {long}zz now") == "pwd is * now"
    assert masked(f"see https://ann:{long}@example.org/a") == "see https://ann:*@example.org/a"
    assert masked("see redis://:xK9$mQ2vLp@cache and http://host:8080/path?to=ann@example.org") == "see redis://:*@cache and http://host:8080/path?to=ann@example.org"
    assert masked("the login is k@9,Q;x<L>2vW, right") == "the login is *, right"
    assert masked("""pwd="k@9 Q;x'L 2vW." {pwd:"k@9Q;xL2vW","a":"b"} pwd='k@9Q""") == """pwd="*" {pwd:"*","a":"b"} pwd='k@9Q"""
    assert guesses_log10("P@ssw0rd") < 1 < guesses_log10("P#ssw0rd")


def test_guesses_take_linear_time():
    started = time.process_time()
    assert guesses_log10("a" * 50_000) < 6 < guesses_log10("ab9" + "xk2q" * 10_000)
    find_secrets("pwd:'a x://u:" * 20_000)
    assert time.process_time() - started < 10


def test_keys_may_be_quoted_or_have_a_prefix():
    for key in ('"password": ', "DB_PASSWORD=", "dbPassword = ", "token: ", "api_key: ", "'apikey': ", "MY_TOKEN=>", "secret is "):
        assert masked(f"{key}ab$9Kq!xL2 and") == f"{key}* and"
    assert masked('{"password": "ab$9Kq!xL2", "a": 1}') == '{"password": "*", "a": 1}'


def segment_cost(piece, first):
    """The cheapest way to guess one segment as a whole, by the definitions in words."""
    low, costs = piece.lower(), [len(piece)] if len(piece) == 1 else []
    for plain, extra in ((low, 0), (low.translate(LEET), 1)):
        if plain in RANKS:
            costs.append(math.log10(RANKS[plain] + 1) + math.log10(2) * (extra + (piece != low)))
    if DATE.fullmatch(piece):
        costs.append(math.log10(36_525 if len(piece) > 4 else 120))
    steps = {row[i : i + 2][::d] for row in KEYBOARD_ROWS for i in range(len(row)) for d in (1, -1)}
    if len(piece) >= 3 and all(low[i : i + 2] in steps for i in range(len(piece) - 1)):
        costs.append(math.log10(40 * len(piece)))
    for unit in (1, 2, 3, 4):
        times = len(piece) // unit
        if times >= 2 and len(piece) >= 3 and low == low[:unit] * times:
            costs.append(unit + math.log10(times))
    joint = 0 if first or len(piece) == 1 else math.log10(2)
    return min(costs, default=math.inf) + joint


def test_guesses_equal_a_search_over_all_segmentations():
    pick = random.Random(9)
    parts = ["pass", "P@ss", "key", "1999", "12", "qwe", "aaa", "abab", "x", "K", "9", "$", "Home", "0512", "rewq"]
    for _ in range(150):
        value = "".join(pick.choice(parts) for _ in range(4))[:10]
        n, best = len(value), math.inf
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
            edges = [0, *cuts, n]
            best = min(best, sum(segment_cost(value[a:b], a == 0) for a, b in zip(edges, edges[1:])))
        # Walks and repeats are only tried at full length, so a search may at times find a slightly cheaper way.
        assert guesses_log10(value) == pytest.approx(best, abs=0.35) and guesses_log10(value) >= best - 1e-9, value


def test_ordinary_sentences_stay_whole(spark):
    texts = ["The secret is patience and time.", "Login was impossible, as a token is generated when needed.", None, "", "The password is vK9$mQ2xLp now."]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, word int")
    out = [r["text"] for r in mask_secrets(docs, "*").orderBy("doc_id").collect()]
    assert out == [*texts[:4], "The password is * now."]
