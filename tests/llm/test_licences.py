"""Licence notices compared with the Dice coefficient of every window of words and template."""

import random
import re

from cases import ODD_TEXTS, documents, random_words

from vigil.llm.licences import LEAST_DICE, NOTICES, TEMPLATES, TEXTS, notices


def bigrams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    return list(zip(words, words[1:], strict=False)) or [tuple(words)] * bool(words)


def dice(one, other):
    return 2 * len(one & other) / (len(one) + len(other))


def best(line):
    """The best coefficient of a whole line."""
    own = set(bigrams(line))
    return max(dice(own, set(bigrams(t))) for _, t in TEMPLATES)


def by_hand(text, templates):
    """(licence, Dice) of the windows to report, from all windows of the text."""
    own, found = bigrams(text), []
    for k, (_, template) in enumerate(templates):
        other = bigrams(template)
        longest = int((2 - LEAST_DICE) / LEAST_DICE * len(other) + 1e-9)
        member = [False, *(g in set(other) for g in own), False]
        for i in range(len(own)):
            for j in range(i + 1, min(i + longest, len(own)) + 1):
                if member[i + 1] and not member[i] and member[j] and not member[j + 1]:
                    window = set(own[i:j])
                    if (d := dice(window, set(other))) >= LEAST_DICE:
                        found.append((-len(window & set(other)) * d, -d, i, k, j))
    taken, covered = [], set()
    for _, d, i, k, j in sorted(found):
        if 2 * len(covered & set(range(i, j))) < j - i:
            covered |= set(range(i, j))
            taken.append((i, j, templates[k][0], round(-d, 9)))
    return [x[2:] for x in sorted(taken)]


def scan(spark, texts, *args):
    rows = documents(spark, texts).select("doc_id", notices(*args)("text").alias("n")).collect()
    return [r.n for r in sorted(rows, key=lambda r: r.doc_id)]


def test_windows_of_every_text(spark):
    rng, texts = random.Random(3), [*ODD_TEXTS, "\n".join(t for _, t in NOTICES), "Released under the MIT License. " * 40]
    for seed in range(60):
        # Made up: notices with lost, strange and repeated words between other words.
        words = random_words(seed, rng.randrange(9))
        for _ in range(rng.randrange(1, 4)):
            words += [w for w in rng.choice(NOTICES)[1].split() for w in rng.choices([[w], [], [w, "other"], [w, w]], [12, 1, 1, 1])[0]]
            words += random_words(seed + 100, rng.randrange(5))
        texts.append("".join(w + rng.choice("  \n") for w in words))
    for text, found in zip(texts, scan(spark, texts, NOTICES), strict=True):
        assert [(x.licence, round(x.dice, 9)) for x in found] == by_hand(text or "", NOTICES)


def test_notices_alone_on_a_line(spark):
    lines = [t for _, t in NOTICES] + [t.upper().replace(" ", "  ") + " extra words" for _, t in NOTICES] + ["", "the licence of this work", "Licensed"]
    together, *alone = scan(spark, ["\n".join(lines), *lines])
    wanted = [i for i, line in enumerate(lines) if best(line) >= LEAST_DICE]
    assert [x.line for x in together] == wanted
    assert [i for i, found in enumerate(alone) if found] == wanted
    assert [x.licence for x in together] == [licence for licence, _ in NOTICES] * 2
    assert all(found[0].dice >= best(lines[i]) for i, found in enumerate(alone) if found)


def test_wrapped_notices_and_notices_within_a_line(spark):
    template = dict(NOTICES)
    texts = [
        "first line\n" + template["BSD-3-Clause"].replace("with or without ", "with or without\n"),
        "\n".join(re.findall(r"(?:\S+\s*){1,12}", template["ISC"])),
        "Our notes on bread. Released under the MIT License. The oven should be hot before the dough goes in.",
        "# Licensed under the Apache License,\n# Version 2.0.\nimport os",
    ]
    assert [[(x.line, x.licence) for x in found] for found in scan(spark, texts)] == [[(1, "BSD-3-Clause")], [(0, "ISC")], [(0, "MIT")], [(0, "Apache-2.0")]]


def test_whole_licence_texts(spark):
    texts = [f"{' '.join(random_words(i, 50))}\n{t}\n{' '.join(random_words(i + 50, 50))}" for i, (_, t) in enumerate(TEXTS)]
    one_line = [" ".join(t.split()) for t in texts]
    # Made up: every 15th word is another one.
    changed = [" ".join("other" if i % 15 == 14 else w for i, w in enumerate(t.split())) for t in texts]
    for form in (texts, one_line, changed):
        assert [{x.licence for x in found} for found in scan(spark, form)] == [{licence} for licence, _ in TEXTS]
