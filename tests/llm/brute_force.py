"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*$|[。！？]"""
SEPARATOR = r"^([|>›•·/]+|::)$"
EMPHATIC = "[!?]{2}"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_positions(words):
    """Return the positions of words covered by a 5-gram that occurs more than once."""
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }


def word_measures(text):
    """Return word, word-character, symbol, duplicate-line and repeated-word counts, plus a quality failure flag."""
    text, words = text or "", words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    repeated = find_repeated_positions(words)
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def shingles(text):
    words = words_of(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return (
        {" ".join(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(texts):
    """Map each document ID to its shingle count and connected component, using all-pairs Jaccard similarity."""
    by_id = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_similar(left, right):
        overlap = (
            len(left & right)
            if 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right))
            else 0
        )
        return overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap)

    components = connected_components(
        by_id,
        [(a, b) for a, b in combinations(by_id, 2) if is_similar(by_id[a], by_id[b])],
    )
    return {doc_id: (len(by_id[doc_id]), components[doc_id]) for doc_id in by_id}


def find_pii_spans(text):
    """Return (type, start, end) for each email address, IP address, card number and phone number."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_terms = (
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def tokenize_license(text):
    text = text.lower().replace("licence", "license")
    words = re.findall(r"[^\W_]+(?:(?<=[0-9])\.[0-9]+)*", text)
    return [re.sub(r"^v(?=[0-9])|(\.0+)+$", "", word) for word in words]


def word_bigrams(text):
    return list(pairwise(tokenize_license(text)))


def bigrams(text):
    return set(word_bigrams(text))


def find_template_matches(text, templates):
    """Return the bigram set of each run of template bigrams, both contiguous and with gaps of up to six bigrams."""
    pairs = word_bigrams(text)
    template_bigrams = set().union(*(template for _, template in templates))
    mask = "".join("x" if pair in template_bigrams else "-" for pair in pairs)
    return [
        set(pairs[slice(*run.span())])
        for pattern in ("x+", "x(?:-{0,6}x)*")
        for run in re.finditer(pattern, mask)
    ]


def licenses(text, templates, min_dice):
    """Return each license that is some passage's best match among all `templates`, with its highest Dice score."""

    def matches_identifier(passage, name, template):
        has_identifier = "-" not in name or re.search(r"-[0-9.]+$", name)
        identifier_tokens = (
            set(tokenize_license(name.rpartition("-")[2])) if has_identifier else set()
        )
        identifier_bigrams = {
            pair for pair in template if identifier_tokens & set(pair)
        }
        return not identifier_bigrams or identifier_bigrams & passage

    text, scores = text or "", {}
    body = re.sub(r"(?i)(copyright *(\(c\)|©|[0-9]{4})|©)[^.\n]*", "", text)
    passages = {
        (frozenset(bigrams(segment)), False)
        for segment in {body, *body.split("\n\n"), *body.split("\n")}
    }
    for passage, is_run in passages | {
        (frozenset(run), True) for run in find_template_matches(text, templates)
    }:
        candidates = (
            (name, tmpl)
            for name, tmpl in templates
            if passage & tmpl and matches_identifier(passage, name, tmpl)
        )
        overlaps = (
            (
                name,
                len(passage & tmpl),
                max(len(passage), is_run * len(tmpl)) + len(tmpl),
            )
            for name, tmpl in candidates
        )
        neg_dice, name = min(
            (
                (-Fraction(2 * overlap, total), name)
                for name, overlap, total in overlaps
            ),
            default=(0, ""),
        )
        if -neg_dice >= min_dice:
            scores[name] = max(scores.get(name, 0), -neg_dice)
    return [
        (name, float(dice))
        for name, dice in sorted(
            scores.items(), key=lambda match: (-match[1], match[0])
        )
    ]


def bootstrap_instance_confidences(edges, seeds, settings):
    """Return the nonzero confidences, in millionths, of non-seed instances in a pattern-instance graph."""
    scores = {instance: 10**6 * (instance in seeds) for _, instance in edges}

    def score_edge(pattern, instance):
        other_scores = [
            scores[other]
            for edge_pattern, other in edges
            if edge_pattern == pattern and other != instance
        ]
        confidence = sum(other_scores) // max(len(other_scores) + settings.doubt, 1)
        support = sum(map(bool, other_scores))
        return confidence * (
            support >= settings.min_support
            and confidence >= round(settings.min_confidence * 10**6)
        )

    for _ in range(settings.iterations):
        updates = [
            (instance, score_edge(pattern, instance))
            for pattern, instance in edges
            if instance not in seeds
        ]
        scores |= dict(sorted(updates))
    return {
        instance: score
        for instance, score in scores.items()
        if score and instance not in seeds
    }


def is_loud(word):
    return word.isupper() and any(
        a.isupper() and b.isupper() for a, b in pairwise(word)
    )


def line_features(text):
    """Yield the word-character count and line-level quality model features for each non-blank line."""
    lines = [line for line in text.split("\n") if words_of(line)]
    repeated = find_repeated_positions(words_of(text))
    start = 0
    for i, words in enumerate(map(words_of, lines)):
        predicates = [
            re.compile(pattern).search
            for pattern in (SENTENCE_END, EMPHATIC, SEPARATOR, "[#*$%&|<>]", "[0-9]")
        ]
        predicates = [
            *predicates[:2],
            is_loud,
            *predicates[2:],
            lambda word: word.isalpha() and len(word) <= 3,
        ]
        counts = [
            sum(a == b for a, b in pairwise(words)),
            len(repeated & set(range(start, start + len(words)))),
        ]
        counts += [len(list(filter(predicate, words))) for predicate in predicates]
        n_chars = sum(map(len, words))
        start = start + len(words)
        length_features = math.log(len(words)) / 5, math.log(n_chars / len(words)) / 2
        yield n_chars, [
            *(count / (len(words) + 1) for count in counts),
            lines[i] in lines[:i],
            *length_features,
            1,
        ]


def passes_line_rules(text, rules):
    """Return whether a text passes the word checks and retains enough characters after dropping low-quality lines."""

    def is_low_quality(line):
        words = words_of(line)

        def exceeds_threshold(count, max_ratio, min_count):
            return count >= min_count and count > max_ratio * len(words)

        def count_matches(pattern):
            return sum(bool(re.search(pattern, word)) for word in words)

        navigation_match = re.fullmatch(
            rf"(?i)[\W\d_]*({'|'.join(rules.navigation_phrases)})[\W\d_]*", line
        )
        boilerplate_match = re.search(
            rf"(?i)\b({'|'.join(rules.boilerplate_phrases)})\b", line
        )
        return (
            (
                len(words) <= rules.max_notice_words
                and (navigation_match or boilerplate_match)
            )
            or (
                len(words) < rules.min_unpunctuated_words
                and not count_matches(SENTENCE_END)
            )
            or exceeds_threshold(count_matches(SEPARATOR), rules.max_separator_share, 2)
            or exceeds_threshold(count_matches(EMPHATIC), rules.max_emphatic_share, 2)
            or exceeds_threshold(
                sum(char in "#*$%&|<>" for char in line), rules.max_symbols_per_word, 3
            )
            or exceeds_threshold(sum(map(is_loud, words)), rules.max_capitals_share, 3)
            or exceeds_threshold(
                sum(a == b for a, b in pairwise(words)), rules.max_stutter_share, 3
            )
        )

    _, word_chars, *_, failed = word_measures(text)
    dropped_chars = sum(
        len(word)
        for line in (text or "").split("\n")
        if is_low_quality(line)
        for word in words_of(line)
    )
    return not failed and 100 * dropped_chars <= rules.max_lost_percent * word_chars
