import re

from pvcube.llm.quality import quality_rules
from rows import SCHEMA, documents, made_up_texts

WHITE = " \t\n\x0b\x0c\r"


def plain_counts(text):
    words = [w for w in re.split("[ \t-\r]+", text or "") if w]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if line.strip(WHITE)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed


def test_counts_match_plain_python(spark):
    texts = [*made_up_texts(60), "a b c d e f g h a b c d e f g h", "# * $\n# * $ | <x>", "eins zwei drei vier fünf " * 3]
    found = {r.doc_id: r for r in quality_rules(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(text)
    assert quality_rules(documents(spark, [])).collect() == []


def test_depleted_documents_are_rejected(spark):
    """A made-up host whose documents all carry the same menu, some with hardly anything else."""
    menu = "Home and news and prices and help\nAll rights of this page are reserved"
    own = lambda i, n: " ".join(f"word{i}x{k}" for k in range(n))
    texts = {i: f"{own(i, 40)}\n  {menu.upper()} \n" if i % 4 else f"{menu}\n{own(i, 3)}" for i in range(1, 41)}
    rows = [(i, t, None, "host" if i < 40 else None, 0, "k", 1) for i, t in texts.items()]
    rows += [(100 + i, texts[4], None, "host", 0, None, None) for i in range(30)]
    found = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    first, depleted = found[1], [i for i in range(4, 40, 4)]
    assert first.kept and first.clean_text == texts[1]
    assert all(not found[i].kept and not found[i].base_failed and found[i].removed_chars > 60 for i in depleted)
    assert all(found[i].kept and "RIGHTS" not in found[i].clean_text for i in range(2, 40) if i % 4)
    # The menu is no shared line where a host has one document, and copies of a text do not make a line frequent.
    assert found[40].kept and found[40].removed_chars == 0
    copies = [(i, texts[1], None, "other", 0, None, None) for i in range(50)]
    assert all(r.kept for r in quality_rules(spark.createDataFrame(copies, SCHEMA)).collect())
