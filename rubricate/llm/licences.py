"""Licence detection with a trained paragraph classifier.

A multinomial logistic regression over word 1- to 3-grams classifies each paragraph as a licence
family, ``unknown`` (a notice for any other licence) or ordinary text. Out-of-vocabulary words map
to a single placeholder token, which lets the model learn to recognize unseen licence names.
Probabilities are calibrated on notice texts held out entirely from the initial fit. A family is
reported only if its probability is high enough, the paragraph matches one of its templates
including the full licence name, and the paragraph neither adds a restriction nor negates the
licence. Any other notice is reported as ``unknown``.
"""

import random
import re
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubricate.llm import licence_texts
from rubricate.llm.arrays import changes, positions_in, scramble
from rubricate.llm.optimize import dot, minimize
from rubricate.llm.texts import Words, map_texts

UNKNOWN = "unknown"

_ORDINARY = "ordinary"
_NOTICES = "ARRAY<STRUCT<paragraph: INT, family: STRING, probability: DOUBLE, template_share: DOUBLE>>"
# Split paragraphs at blank lines, after lines ending a sentence and before lines opening a notice.
_OPENS_NOTICE = (
    r"[ \t#*/;-]{0,12}(?:SPDX-|Licen[cs]e:|Licen[cs]ed under|Released under|All rights)"
)
_PARAGRAPH_BREAK = (
    rf"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n|(?={_OPENS_NOTICE}))\s*"
)
_SPELLINGS = [
    (re.compile(pattern), repl) for pattern, repl in licence_texts.SPELLINGS.items()
]
_MAY_BE_NOTICE = (
    r"(?i)licen[cs]|copyright|rights|permi[st]|public domain|proprietary|prohibited"
)
_NGRAM_SIZES = (1, 2, 3)
_EXAMPLES_PER_CLASS = 300
_RIDGE = 0.3
_TOLERANCE = 1e-3


class Template(NamedTuple):
    """The unigrams and bigrams of one notice text, and the subset that names the licence."""

    terms: frozenset
    name: frozenset


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the ``words`` in known notices and of the ``ngrams`` used as features."""

    words: np.ndarray
    ngrams: np.ndarray

    def all_ngrams(self, paragraphs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph index and hash of every n-gram with an in-vocabulary word."""
        words = Words.of(_respelt(paragraphs))
        # Out-of-vocabulary words map to 0, and n-grams made up only of them also hash to 0.
        token_hashes = scramble(
            (positions_in(self.words, words.hashes()) + 1).view(np.uint64)
        )
        ngrams_by_size = [words.ngrams(token_hashes, size) for size in _NGRAM_SIZES]
        hashes, starts = map(np.concatenate, zip(*ngrams_by_size))
        in_vocab = np.flatnonzero(hashes)
        return words.text[starts[in_vocab]], hashes[in_vocab]

    def matrix(self, paragraphs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the sparse binary paragraph-feature matrix."""
        rows, hashes = self.all_ngrams(paragraphs)
        cols = positions_in(self.ngrams, hashes)
        flat_indices = np.sort((rows * len(self.ngrams) + cols)[cols >= 0])
        return np.divmod(flat_indices[changes(flat_indices)], len(self.ngrams))


@dataclass(frozen=True)
class LicenceModel:
    """Licence classifier with a row of ``weights`` per class (bias last). Class 0 is plain text."""

    classes: list[str]
    vocabulary: Vocabulary
    weights: np.ndarray
    templates: dict[str, list[Template]]
    min_probability: float = 0.6
    min_template_share: float = 0.75

    def scan(self, text: Column) -> Column:
        """Return the licence notices in ``text`` in order. Null or empty text has no notices.

        Each notice has a zero-based ``paragraph`` index, a ``family``, the ``probability`` of the
        top class, and a ``template_share``: the largest fraction of unigrams and bigrams that the
        paragraph matches in any template of that class. Long texts are not truncated. A paragraph
        that names two families gets the more probable one, or ``unknown`` if the other is stricter.
        """
        return map_texts(self._scan, _NOTICES, text)

    def probabilities(self, paragraphs: list[str]) -> np.ndarray:
        """Return class probabilities with shape ``(n_classes, n_paragraphs)``."""
        features = self.vocabulary.matrix(paragraphs)
        return np.exp(_log_probabilities(self.weights, *features, len(paragraphs)))

    def _scan(self, texts: list[str]) -> list[list[tuple]]:
        docs = [re.split(_PARAGRAPH_BREAK, text) for text in texts]
        positions = [
            (row, para_idx)
            for row, doc in enumerate(docs)
            for para_idx in range(len(doc))
        ]
        probs = self.probabilities([paragraph for doc in docs for paragraph in doc])
        notices = [[] for _ in texts]
        for index in np.flatnonzero(probs[0] < 0.5):
            (row, para_idx), top_class = positions[index], 1 + probs[1:, index].argmax()
            family = self.classes[top_class]
            prob = probs[top_class, index]
            terms = _terms(docs[row][para_idx])
            overlap = self._share(terms, family)
            is_confirmed = (
                prob >= self.min_probability and overlap >= self.min_template_share
            )
            label = (
                family if is_confirmed and not self._narrows(terms, family) else UNKNOWN
            )
            notices[row].append((para_idx, label, prob, overlap))
        return notices

    def _share(self, terms: frozenset, family: str) -> float:
        candidates = (
            tmpl.terms for tmpl in self.templates[family] if tmpl.name <= terms
        )
        return max(
            (len(terms & expected) / len(expected) for expected in candidates),
            default=0.0,
        )

    def _narrows(self, terms: frozenset, family: str) -> bool:
        """Check whether a paragraph adds a restriction to the family or names a stricter family."""
        ranking = licence_texts.STRICTEST_FIRST
        if family not in ranking:
            return False
        extra = terms.difference(*(tmpl.terms for tmpl in self.templates[family]))
        stricter = (self.templates[other] for other in ranking[: ranking.index(family)])
        names = {
            tmpl.name
            for templates in stricter
            for tmpl in templates
            if tmpl.name & extra
        }
        return bool(extra & licence_texts.RESTRICTIONS) or any(
            name <= terms for name in names
        )


def train(docs_df: DataFrame, sample_rows: int = 3000, seed: int = 0) -> LicenceModel:
    """Train the classifier on augmented notices and on ordinary paragraphs from ``docs_df``.

    Negative examples come from up to ``sample_rows`` rows, one paragraph per row, sampled by a hash
    of ``doc_id`` and ``text``. If the table is empty, only the built-in examples are used.
    """
    rng = random.Random(seed)
    class_texts = _wordings()
    negatives = _ordinary_paragraphs(docs_df, sample_rows)
    negatives += ["Copyright (c) 2020 Example", "See elsewhere for details."] * 50
    holdout = {
        t for texts in class_texts.values() for t in rng.sample(texts, len(texts) // 5)
    }
    train_texts = {
        name: [t for t in texts if t not in holdout]
        for name, texts in class_texts.items()
    }
    val_texts = {
        name: [t for t in texts if t in holdout] for name, texts in class_texts.items()
    }
    n_val = len(negatives) // 5
    train_set = _examples(
        train_texts, negatives[n_val:], _EXAMPLES_PER_CLASS * 4 // 5, rng
    )
    val_set = _examples(val_texts, negatives[:n_val], _EXAMPLES_PER_CLASS // 5, rng)
    full_set = train_set[0] + val_set[0], np.append(train_set[1], val_set[1])

    # Leave other licences' names out of the vocabulary so that they represent any unseen name.
    vocab_texts = [
        text for texts in licence_texts.templates().values() for text in texts
    ]
    vocab_texts = _respelt(
        vocab_texts + licence_texts.OTHER_NOTICES + licence_texts.DENIALS
    )
    vocab = Vocabulary(
        np.unique(Words.of(vocab_texts).hashes()), np.empty(0, np.uint64)
    )
    ngrams, counts = np.unique(vocab.all_ngrams(full_set[0])[1], return_counts=True)
    vocab = replace(vocab, ngrams=ngrams[counts > 2])

    weights = _fit(
        np.zeros((len(class_texts), len(vocab.ngrams) + 1)), vocab, *train_set
    )
    weights = _fit(weights, vocab, *full_set) / _temperature(weights, vocab, *val_set)
    templates = {name: _templates(name) for name in class_texts}
    return LicenceModel(list(class_texts), vocab, weights, templates)


def main_licence(notices: Column) -> Column:
    """Return the strictest open licence family, else ``Proprietary``, else ``unknown``, else null.

    Open licences often begin with "All rights reserved", so that phrase only determines the result
    when no open licence is found.
    """
    families = notices["family"]
    fallbacks = (licence_texts.PROPRIETARY, UNKNOWN)
    strictest = F.get(
        F.array_intersect(F.lit(licence_texts.STRICTEST_FIRST), families), 0
    )
    fallback_cols = [
        F.when(F.array_contains(families, name), name) for name in fallbacks
    ]
    return F.coalesce(strictest, *fallback_cols)


def _ordinary_paragraphs(docs_df: DataFrame, sample_rows: int) -> list[str]:
    row_hash = F.xxhash64("doc_id", "text")
    paragraphs = F.split(F.make_valid_utf8("text"), "\n")
    sampled_paragraph = F.get(
        paragraphs, F.pmod(row_hash, F.size(paragraphs)).cast("int")
    )
    non_empty_df = docs_df.where("text != ''")
    # Prefilter by hash, otherwise every task would send its own top-k rows to the driver.
    n_docs = non_empty_df.select(F.approx_count_distinct(row_hash)).first()[0]
    candidates_df = non_empty_df.where(
        (row_hash / 2.0**64 + 0.5) * n_docs < 2 * sample_rows + 50
    )
    paragraphs_df = candidates_df.select(row_hash.alias("draw"), sampled_paragraph)
    sample = [
        paragraph for _, paragraph in paragraphs_df.orderBy("draw").take(sample_rows)
    ]
    return [
        paragraph for paragraph in sample if not re.search(_MAY_BE_NOTICE, paragraph)
    ]


def _wordings() -> dict[str, list[str]]:
    """Return the seed texts for each class, with the ordinary-text class first."""
    rendered = [
        tmpl.format(name)
        for tmpl in licence_texts.FRAMES
        for name in licence_texts.OTHER_NAMES
    ]
    names = [aliases[0] for aliases in licence_texts.NAMES.values()]
    negated = [tmpl.format(name) for tmpl in licence_texts.DENIALS for name in names]
    others = (
        [text for text in rendered if "icense" in text]
        + licence_texts.OTHER_NOTICES
        + negated
    )
    ordinary = [*licence_texts.LOOKALIKES, ""]
    return {_ORDINARY: ordinary, UNKNOWN: others, **licence_texts.templates()}


def _examples(
    class_texts: dict[str, list[str]],
    negatives: list[str],
    n_per_class: int,
    rng: random.Random,
) -> tuple[list[str], np.ndarray]:
    """Generate paragraphs and class labels, randomly dropping a word or adding surrounding text."""

    def augment(text: str) -> str:
        words = text.split()
        if len(words) > 12 and rng.random() < 0.3:
            del words[rng.randrange(3)]
        prefix, suffix = (
            rng.choice(negatives) if rng.random() < 0.3 else "" for _ in range(2)
        )
        return " ".join([prefix, *words, suffix])

    def make_hard_negative(text: str) -> str:
        """Build a negative example from two notice words separated by filler words."""
        return " ".join(f"some {word} thing" for word in rng.sample(_words(text), 2))

    standard_notices = {*licence_texts.OTHER_NOTICES}.union(
        *licence_texts.NOTICES.values()
    )
    examples = [(paragraph, 0) for paragraph in negatives]
    for label, texts in enumerate(class_texts.values()):
        examples += [(make_hard_negative(text), 0) for text in texts if label > 0]
        # Oversample standard notices: each is one of dozens of variants but by far the most common.
        weights = [len(texts) / 8 if text in standard_notices else 1 for text in texts]
        sampled = rng.choices(texts, weights, k=n_per_class) if texts else []
        examples += [(augment(text), label) for text in texts + sampled]
    paragraphs, labels = zip(*examples)
    return list(paragraphs), np.array(labels)


def _fit(
    init_weights: np.ndarray,
    vocab: Vocabulary,
    paragraphs: list[str],
    labels: np.ndarray,
) -> np.ndarray:
    rows, cols = vocab.matrix(paragraphs)
    one_hot = labels == np.arange(len(init_weights))[:, None]
    n_features = len(vocab.ngrams)

    def loss_and_grad(w: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = _log_probabilities(
            w.reshape(init_weights.shape), rows, cols, len(labels)
        )
        errors = np.exp(log_probs) - one_hot
        grads = [
            np.append(np.bincount(cols, err[rows], n_features), err.sum())
            for err in errors
        ]
        return (
            _RIDGE / 2 * dot(w, w) - log_probs[one_hot].sum(),
            np.ravel(grads) + _RIDGE * w,
        )

    return minimize(loss_and_grad, init_weights.ravel(), _TOLERANCE).reshape(
        init_weights.shape
    )


def _temperature(
    weights: np.ndarray, vocab: Vocabulary, paragraphs: list[str], labels: np.ndarray
) -> float:
    """Return the softmax temperature that maximizes the likelihood of the held-out examples."""
    features = vocab.matrix(paragraphs)
    indices = np.arange(len(labels))

    def log_likelihood(temperature: float) -> float:
        log_probs = _log_probabilities(weights / temperature, *features, len(labels))
        return log_probs[labels, indices].sum()

    return max(np.geomspace(0.5, 4, 25), key=log_likelihood)


def _log_probabilities(
    weights: np.ndarray, rows: np.ndarray, cols: np.ndarray, n_rows: int
) -> np.ndarray:
    logits = np.array([np.bincount(rows, w[cols], n_rows) + w[-1] for w in weights])
    logits -= logits.max(axis=0)
    return logits - np.log(np.exp(logits).sum(axis=0))


def _templates(family: str) -> list[Template]:
    """Build a family's templates.

    A licence name must match in full and in order, ignoring generic words and numbers.
    """

    def is_distinctive(term: str | tuple[str, str]) -> bool:
        words = [term] if isinstance(term, str) else term
        return not any(
            word.isdigit() or word in licence_texts.GENERIC_WORDS for word in words
        )

    name_templates = [
        Template(
            _terms(tmpl.format(name)), frozenset(filter(is_distinctive, _terms(name)))
        )
        for name in licence_texts.NAMES.get(family, [])
        for tmpl in licence_texts.FRAMES
    ]
    notices = licence_texts.NOTICES.get(family, [])
    return name_templates + [
        Template(_terms(notice), frozenset()) for notice in notices
    ]


def _respelt(paragraphs: list[str]) -> list[str]:
    joined = "\0".join(
        paragraph.replace("\0", " ") for paragraph in paragraphs
    ).casefold()
    for pattern, repl in _SPELLINGS:
        joined = pattern.sub(repl, joined)
    return joined.split("\0")


def _words(paragraph: str) -> list[str]:
    return re.findall(r"[^\W_]+", _respelt([paragraph])[0])


def _terms(paragraph: str) -> frozenset:
    words = _words(paragraph)
    return frozenset([*words, *zip(words, words[1:])])
