"""URL filter, chat formatting and vector search on small made-up rows."""

from __future__ import annotations

import json

import numpy as np
import pytest

from transferwatch.llm import chat_format, nearest, url_filter


def _judge(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:end], rest[end:].split("?")[0].split("#")[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    best = None
    for site, verdict in rules:
        name, slash, tail = site.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + tail) and (best is None or len(site) > len(best[0])):
            best = (site, verdict)
    return host, path, best


def test_urls_are_judged_by_the_longest_site(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
    urls = [
        "http://example.org/es/1", "https://a.b.EXAMPLE.org/en/15?x=1", "http://example.org/en/2", "http://notexample.org/es/", "http://x.com/de/", "http://x.com/fr/a#b",
        "http://x.com/De/", "http://org", "http://a.org?x=/", "http://spam-farm.example.net/a", "http://a.net/CHEAP_pills", "http://a.net/spam/farm", "http://cheap-pills.org/",
        "no scheme", "", None, "://com/de/", "x://y://com/de/", "http://com/de/\nnew", "http://user@x.com:80/de/", "http://x.com/de/", "http://é.org/ü",
    ]
    table = spark.createDataFrame([(i, u, "x", "x") for i, u in enumerate(urls)], "page_id long, url string, host string, word string")
    spam = {9, 10}
    for r in url_filter.judge_urls(table, url_filter.SITES + url_filter.SPAM_WORDS).collect():
        host, path, best = _judge(urls[r.page_id], rules)
        assert (r.host, r.path, r.rule) == (host, path, best and best[0]), urls[r.page_id]
        assert r.verdict == (best[1] if best else "block" if r.page_id in spam else "allow")
    assert url_filter.judge_urls(table.limit(0), url_filter.SITES).isEmpty()


def test_hosts_of_unwanted_trades_are_blocked(spark, tmp_path):
    unwanted = {
        "betting": ["sports-betting.test", "www.poker.room7.test", "best.bet"],
        "advertising and tracking": ["ads.shop.test", "ad.server3.test:80", "click-tracking.test"],
        "adult": ["adult-films.test", "www.hentai.test", "live.sex"],
    }
    wanted = [
        "tracker.ceph.test", "telemetry.space.gov", "lottery.state.gov", "casino.town.gov.uk", "en.wiki.test/wiki/Casino_Royale", "health.test/viagra-side-effects",
        "adult-education.test", "alphabet.test", "govern.ad", "news.test/betting/adult/ads", "sex-health.test", "roads.test",
    ]
    blocked = [host for hosts in unwanted.values() for host in hosts]
    spark.createDataFrame([(i, f"https://{a}/x") for i, a in enumerate(blocked + wanted)], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls_job(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(got))] == ["block"] * len(blocked) + ["allow"] * len(wanted)


@pytest.mark.parametrize("text", ["", "plain", "<|turn|>user\n", "<|end|>\n", "</s>[INST] ok [/INST]", "<\\|x <\\\\| \\<s> [\\INST]", "a\\b < | [INS]"])
def test_turns_can_be_read_back(text):
    formatted, start, end = chat_format.format_turn("assistant", text)
    assert chat_format.read_turn(formatted) == ("assistant", text)
    assert chat_format.unescape(formatted[start:end]) == text
    assert "[INST]" not in formatted and "</s>" not in formatted and formatted.count("<|") == 2
    assert chat_format.read_turn(chat_format.format_turn("a\nb%0A<|end|>", text)[0]) == ("a\nb%0A<|end|>", text)


def test_layouts_become_the_same_turns(spark):
    # Made-up chats in the layouts that training sets commonly use.
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"instruction": "q", "output": "a"}, {"prompt": "q", "completion": "a"}, {"prompt": "q", "response": "a"}, {"question": "q", "answer": "a"},
    ]
    rows = [(i, 0, json.dumps(r)) for i, r in enumerate(records)] + [(90, 0, '{"other": 1}'), (91, 0, "no json"), (92, 0, None), (93, 0, '{"system": "s", "prompt": "q", "completion": "a"}')]
    got = {}
    for r in chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, record string")).orderBy("conv_id", "turn", "part").collect():
        got.setdefault(r.conv_id, []).append(r.formatted and chat_format.read_turn(r.formatted))
    assert all(got[i] == [("user", "q"), ("assistant", "a")] for i in range(len(records)))
    assert got[90] == got[91] == got[92] == [None]
    assert got[93] == [("system", "s"), ("user", "q"), ("assistant", "a")]


def test_fields_without_use_do_not_hide_the_layout():
    # Made-up chats with ids and other fields beside the turns.
    chat = [{"from": "human", "value": "q", "weight": 0}, {"from": "gpt", "value": "a"}]
    for record in ({"id": "x1", "conversations": chat}, {"instruction": "q", "output": "a", "text": "q a", "meta": {"n": [1]}}):
        assert chat_format.canonical_turns(record)[1] == [("user", "q"), ("assistant", "a")]
    assert chat_format.canonical_turns({"id": 1, "conversations": [*chat, "x"]}) == (None, [])


def test_conversation_rows_are_digested_in_order(spark):
    import hashlib

    rows = [(1, 1, "assistant", "B"), (1, 0, "user", "A"), (2, 0, None, None), (1, 2, "assistant", "<|C"), (None, None, "user", "x"), (2, 0, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_chats(chat_format.conversation_records(table))).collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert (got[1].n_turns, got[1].turns_sha256, got[1].loss_chars, got[1].loss_sha256) == (3, sha("user\nA\nassistant\nB\nassistant\n<|C\n"), 4, sha("B<|C"))
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_chars) == (2, sha("\n\n\n\n"), 0) and got[None].n_turns == 1
    assert chat_format.conversation_digests(chat_format.format_chats(chat_format.conversation_records(table.limit(0)))).isEmpty()


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    data = draw.normal(size=(900, 8)).round(1)
    data[100:200] = data[0]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] + [1.0] * 7), (2003, [None] + [1.0] * 7), (2004, [1.0] * 5), (None, [1.0] * 8), (2005, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest_neighbours(table, table.filter("vec_id % 100 = 0"), shard_vectors=200).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 900, 100):
        distance = np.sqrt(((data - data[q]) ** 2).sum(axis=1))
        expected = [i for i in np.lexsort((np.arange(900), distance)) if i != q][:10]
        assert [i for i, _ in got[q]] == expected
        assert [s for _, s in got[q]] == pytest.approx(distance[expected].tolist())
    assert set(got) == set(range(0, 900, 100))
    assert nearest.nearest_neighbours(table.limit(0), table).isEmpty()


def test_clustered_vectors_skip_most_cells_and_lose_nothing(spark):
    draw = np.random.default_rng(8)
    centers = draw.normal(size=(20, 6)) * 50
    data = np.concatenate([c + draw.normal(size=(60, 6)) for c in centers])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    table = spark.createDataFrame(rows + rows[:300], "vec_id long, embedding array<double>")  # repeated rows count once
    got = {}
    for r in nearest.nearest_neighbours(table, table.filter("vec_id % 40 = 0"), k=12, shard_vectors=75).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    distance = np.sqrt(((data[:, None] - data[None]) ** 2).sum(axis=2))
    np.fill_diagonal(distance, np.inf)
    assert got == {q: np.lexsort((np.arange(len(data)), distance[q]))[:12].tolist() for q in range(0, len(data), 40)}

    own, worst = np.repeat(np.arange(20), 60), np.sort(distance, axis=1)[:, 11]
    radii = np.array([np.sqrt(((data[own == i] - centers[i]) ** 2).sum(axis=1)).max() for i in range(20)])
    visit = nearest.cells_in_reach(data, own, worst, centers, radii)
    assert visit.sum(axis=1).mean() < 1  # of 19 other cells
    assert nearest.cells_in_reach(data, own, np.full(len(data), np.inf), centers, radii).sum() == 19 * len(data)


def test_relaxed_search_keeps_most_neighbours():
    data = np.random.default_rng(6).normal(size=(3000, 6))
    ids = np.arange(3000)
    tree = nearest.build_tree(data)
    exact, _ = nearest.search_tree(tree, ids, data, ids[:50], data[:50], 10)
    relaxed, _ = nearest.search_tree(tree, ids, data, ids[:50], data[:50], 10, relax=1.5)
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, relaxed)]) >= 0.9


def test_tool_calls_parts_and_history_are_kept():
    # Made-up chats with calls of tools, texts in parts and earlier turns.
    call = [{"id": "1", "function": {"name": "add", "arguments": "{}"}}]
    chat = {"messages": [
        {"role": "user", "content": [{"type": "text", "text": "what is"}, {"type": "image_url", "image_url": {"url": "x.png"}}]},
        {"role": "assistant", "content": None, "tool_calls": call}, {"role": "tool", "content": "3", "tool_call_id": "1"}, {"role": "assistant", "content": "three"},
    ]}
    layout, turns = chat_format.canonical_turns(chat)
    assert layout == "messages" and [role for role, _ in turns] == ["user", "assistant", "tool", "assistant"]
    assert turns[0][1].startswith("what is\n") and "x.png" in turns[0][1] and json.loads(turns[1][1]) == {"tool_calls": call}
    record = {"system": "s", "instruction": "q", "output": "a", "history": [["p", "o"]]}
    assert chat_format.canonical_turns(record)[1] == [("system", "s"), ("user", "p"), ("assistant", "o"), ("user", "q"), ("assistant", "a")]
    assert chat_format.canonical_turns({"instruction": "q", "context": "c", "response": "a"})[1] == [("user", "q"), ("user", "c"), ("assistant", "a")]
    assert chat_format.canonical_turns({"question": "q", "context": "c", "answer": "a"})[1] == [("user", "c"), ("user", "q"), ("assistant", "a")]
