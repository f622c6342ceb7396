from __future__ import annotations

from collections import defaultdict

from lectern.llm import lines
from tests.llm.rows import ODD_TEXTS, documents


def test_only_lines_of_many_sites_go_and_the_first_document_keeps_them(spark):
    # Made-up boilerplate on 9, 10, 11 and 40 sites.
    texts, sources = list(ODD_TEXTS), ["odd"] * len(ODD_TEXTS)
    for site in range(40):
        own = [f"line on {n}" for n in (9, 10, 11, 40) if site < n]
        texts += ["\n".join([*own, "", f"own text {site}"]), f" line on 40 \nsame\nsame {site}"]
        sources += [f"site{site}"] * 2
    texts.append("line on 9\nline on 10")
    sources.append(None)
    sites, first = defaultdict(set), {}
    for i, (text, source) in enumerate(zip(texts, sources, strict=True)):
        for line in (text or "").split("\n"):
            sites[line.strip(" ")] |= {source} - {None}
            first.setdefault(line.strip(" "), i)
    found = {row["doc_id"]: row for row in lines.remove_boilerplate(documents(spark, texts, sources)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        split = (text or "").split("\n")
        kept = [line for line in split if not line.strip(" ") or len(sites[line.strip(" ")]) < 10 or first[line.strip(" ")] == i]
        assert found[i]["text"] == (None if text is None else "\n".join(kept))
        assert found[i]["n_removed_lines"] == len(split) - len(kept)
    assert lines.remove_boilerplate(documents(spark, ["a"]).limit(0)).count() == 0
