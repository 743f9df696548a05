"""Brute-force reference implementations for help pages, speech captures and name files."""

import hashlib
import math
import posixpath
import re
import unicodedata
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

import yaml

from tests.bruteforce import common as c
from tests.bruteforce.common import Row, number, obj, string

# English words too common to search for.
STOP_WORDS = set(
    """a an and are at be by can do for from how i if in is it me my of on or the to what when where with
    you your""".split()
)


def _normalize_whitespace(text):
    return " ".join(c.words(text))


def _parse_page(content):
    """Parse a Markdown page into its front matter and non-empty sections."""
    lines, front_matter = content.split("\n"), {}
    delimiters = [
        index for index, line in enumerate(lines) if line.rstrip("\r \t") == "---"
    ]
    if len(delimiters) > 1 and delimiters[0] == 0:
        front_matter, lines = (
            yaml.safe_load("\n".join(lines[1 : delimiters[1]])),
            lines[delimiters[1] + 1 :],
        )
    sections = [Row(title="Overview", level=1, lines=[])]
    for line in lines:
        if heading := re.match(r"(#{1,6})\s+(\S.*)", line):
            title = _normalize_whitespace(re.sub(r"\{#.*\}\Z", "", c.trim(heading[2])))
            sections.append(
                Row(
                    own_title=title,
                    title=title or "Section",
                    level=len(heading[1]),
                    lines=[],
                )
            )
        sections[-1].lines.append(line)
    for section in sections:
        section["slug"] = (
            "-".join(re.findall("[a-z0-9]+", section.title.lower())) or "section"
        )
        section["content"] = c.trim("\n".join(section.lines))
    return front_matter, [section for section in sections if section.content]


def split_help_sections(db):
    for file in db.files("help_page"):
        for position, section in enumerate(_parse_page(file.content)[1]):
            yield file.file_key, position, section.title, section.slug, section.level, section.content


def index_help_pages(db):
    pages = {file.file_key: file.content for file in db.files("help_page")}
    for navigation in db.files("help_nav"):
        for order, entry in c.enumerate_objects(obj(navigation.content), "pages"):
            path = string(entry, "path")
            key = f"{posixpath.dirname(navigation.file_key)}/{path}.md"
            if path is not None and key in pages:
                front_matter, sections = _parse_page(pages.pop(key))
                heading = c.first(*(section.own_title for section in sections))
                title = (
                    c.trim(string(front_matter, "title", ""))
                    or heading
                    or c.title_case(path.split("/")[-1].replace("-", " "))
                )
                hint = _normalize_whitespace(
                    string(front_matter, "llm_hint", "")
                ) or _normalize_whitespace(string(front_matter, "description", ""))
                aliases = list(
                    filter(
                        None,
                        map(
                            c.trim,
                            c.get_strings(front_matter, "aliases")
                            or [string(front_matter, "aliases", "")],
                        ),
                    )
                )
                yield key, navigation.organization_id, path, order, c.get_strings(
                    entry, "breadcrumb"
                ), title, hint, aliases


def help_tree_counts(db):
    breadcrumbs = [
        (page[1], page[4]) for page in index_help_pages(db) if page[1] is not None
    ]
    prefix_rows = [
        (tenant, depth, " > ".join(breadcrumb[:depth]), breadcrumb[depth:])
        for tenant, breadcrumb in breadcrumbs
        for depth in (1, 2, 3)[: len(breadcrumb)]
    ]
    for key, pages in c.group_by(prefix_rows, lambda row: row[:3]).items():
        suffixes = [page[3] for page in pages]
        yield *key, suffixes.count([]), len(suffixes), len(
            {suffix[0] for suffix in suffixes if suffix}
        )


def _tokenize(text):
    return [
        token.lower()
        for token in re.findall("[A-Za-z0-9_]{2,}", text)
        if token.lower() not in STOP_WORDS
    ]


def _score_terms(terms, fields, match_bonus):
    term_scores = [
        sum(weight * min(tokens.count(term), cap) for tokens, weight, cap in fields)
        for term in terms
    ]
    return sum(score + match_bonus for score in term_scores if score)


def _score_page(page, terms):
    def has_phrase(tokens):
        return " ".join(terms) in " ".join(tokens)

    best_section, best_score = Row(content=[]), 0
    for section in page.sections:
        section_score = _score_terms(
            terms, [(section.title, 7, 2), (section.content, 1, 4)], 4
        ) + 6 * has_phrase(section.content)
        if section_score > best_score:
            best_section, best_score = section, section_score
    fields = [
        (page.path, 6, 3),
        (page.title, 10, 2),
        (page.trail, 4, 2),
        (page.hint, 7, 3),
        (page.aliases, 7, 3),
    ]
    score = _score_terms(terms, fields, 8) + best_score
    bonuses = (
        (page.title, 12),
        (page.hint, 8),
        (page.path, 8),
        (best_section.content, 4),
    )
    return (
        score
        and score + next((bonus for tokens, bonus in bonuses if has_phrase(tokens)), 0),
        best_section.slug,
    )


def search_help_pages(db):
    pages = []
    for key, tenant, path, order, breadcrumb, title, hint, aliases in index_help_pages(
        db
    ):
        texts = {
            "path": path,
            "trail": " ".join(breadcrumb),
            "title": title,
            "hint": hint,
            "aliases": " ".join(aliases),
        }
        sections = _parse_page(db.stored_files_by_id[key].content)[1]
        sections = [
            Row(
                slug=section.slug,
                title=_tokenize(section.title),
                content=_tokenize(section.content),
            )
            for section in sections
        ]
        fields = {name: _tokenize(text) for name, text in texts.items()}
        pages.append(
            Row(fields, key=key, tenant=tenant, order=order, sections=sections)
        )
    pages_by_tenant = c.group_by(
        (page for page in pages if page.tenant is not None), "tenant"
    )
    for event in db.events("kb-search"):
        terms = list(
            dict.fromkeys(_tokenize((event.kb_request or Row()).query_text or ""))
        )
        scored = [
            (*_score_page(page, terms), page)
            for page in pages_by_tenant[db.workflow(event).organization_id]
            if terms
        ]
        ranked = sorted(
            (hit for hit in scored if hit[0]),
            key=lambda hit: (-hit[0], hit[2].order, hit[2].key),
        )
        for rank, (score, slug, page) in enumerate(ranked[:5], 1):
            yield event.run_id, event.seq, rank, page.key, score, slug


def _get_first_object(doc, path):
    return next((item for _, item in c.enumerate_objects(doc, path)), None)


def _parse_word(text, word_info, start, end):
    speaker = word_info.get("speaker")
    speaker = c.as_text(speaker) if isinstance(speaker, str | c.JsonNumber) else None
    return (
        string(text, default=""),
        number(start, default=0),
        number(end, default=0),
        number(word_info, "confidence", 0),
        speaker,
    )


def _read_speech_captures(db):
    for file in db.files("speech_capture"):
        doc = obj(file.content)
        words = []
        transcript_parts = []
        for _, event in c.enumerate_objects(doc, "events"):
            event_type, data, raw_words = (
                string(event, "event_type"),
                event.get("data"),
                [],
            )
            if event_type == "Results":
                alternative = _get_first_object(data, "channel.alternatives")
                raw_words = [
                    word for _, word in c.enumerate_objects(alternative, "words")
                ]
                transcript_parts += filter(
                    None,
                    [c.flag(data, "is_final") and string(alternative, "transcript")],
                )
            elif event_type == "TurnInfo" and string(data, "event") == "EndOfTurn":
                raw_words = [
                    word | {"speaker": None}
                    for _, word in c.enumerate_objects(data, "words")
                ]
                transcript_parts += filter(None, [string(data, "transcript")])
            words += [
                _parse_word(word.get("word"), word, word.get("start"), word.get("end"))
                for word in raw_words
            ]
            for _, result in (
                c.enumerate_objects(data, "results")
                if event_type == "AddTranscript"
                else []
            ):
                alternative = _get_first_object(result, "alternatives")
                if alternative is not None and string(result, "type") == "word":
                    words.append(
                        _parse_word(
                            alternative.get("content"),
                            alternative,
                            result.get("start_time"),
                            result.get("end_time"),
                        )
                    )
                    transcript_parts += filter(None, [words[-1][0]])
                elif transcript_parts and string(result, "type") == "punctuation":
                    transcript_parts[-1] += string(alternative, "content", "")
        terms = sorted(c.get_strings(doc, "keyterms"))
        variant = (
            hashlib.sha256(",".join(terms).encode()).hexdigest()[:8] if terms else ""
        )
        labels = string(doc, "audio_file"), string(doc, "provider"), variant
        if None not in labels:
            yield Row(
                key=file.file_key,
                doc=doc,
                labels=labels,
                words=words,
                transcript=" ".join(transcript_parts),
            )


def load_speech_captures(db):
    for capture in _read_speech_captures(db):
        for position, event in c.enumerate_objects(capture.doc, "events"):
            yield capture.key, position, *capture.labels, number(
                event, "timestamp"
            ), string(event, "event_type")


def speech_words(db):
    return [
        (capture.key, position, *word)
        for capture in _read_speech_captures(db)
        for position, word in enumerate(capture.words)
    ]


def speaker_segments(db):
    for capture in _read_speech_captures(db):
        for position, (speaker, segment_words) in enumerate(
            groupby(capture.words, lambda word: word[4])
        ):
            texts, starts, ends, *_ = zip(*segment_words, strict=True)
            yield capture.key, position, speaker, " ".join(texts), len(texts), starts[
                0
            ], ends[-1]


def compare_speech_providers(db):
    def count_speakers(capture):
        return len({word[4] for word in capture.words if word[4]})

    for audio_captures in c.group_by(
        _read_speech_captures(db), lambda capture: capture.labels[0]
    ).values():
        speaker_counts_differ = len(set(map(count_speakers, audio_captures))) > 1
        for capture in audio_captures:
            yield (
                capture.key,
                *capture.labels,
                number(capture.doc, "duration"),
                len(capture.words),
                count_speakers(capture),
                capture.transcript,
                speaker_counts_differ,
            )


def word_edits(reference, other):
    """Return the word-level Levenshtein distance, computing every cell of the distance matrix."""
    previous_row = list(range(len(other) + 1))
    for word in reference:
        row = [previous_row[0] + 1]
        for index, other_word in enumerate(other):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[index + 1] + 1,
                    previous_row[index] + (word != other_word),
                )
            )
        previous_row = row
    return previous_row[-1]


def speech_word_errors(db):
    def split_words(text):
        return "".join(
            char if unicodedata.category(char)[0] in "LMN" else " "
            for char in text.lower()
        ).split()

    for a, b in combinations(sorted(compare_speech_providers(db)), 2):
        if a[1] and a[1] == b[1]:
            words_a = split_words(a[-2])
            words_b = split_words(b[-2])
            edits = word_edits(words_a, words_b)
            yield a[0], b[0], a[1], a[2], b[2], len(words_a), len(
                words_b
            ), edits, edits / max(len(words_a), len(words_b), 1)


def _read_name_records(db, kind, width):
    lines = (
        c.trim(line).split(",")
        for file in db.files(kind)
        for line in file.content.split("\n")
    )
    return [
        (f[0].lower(), *f[1:])
        for f in lines
        if len(f) == width and f[0] and f[1] in ("M", "F")
    ]


def build_name_model(db):
    counts = Counter()
    for name, sex, count in _read_name_records(db, "name_counts", 3):
        counts[name, sex] += int(count) if count.isascii() and count.isdigit() else 0
    for name in {name for (name, _), count in counts.items() if count}:
        male = counts[name, "M"]
        female = counts[name, "F"]
        confidence = Fraction(max(male, female), male + female) * min(
            1, Fraction(math.log10(male + female)) / 5
        )
        yield name, male, female, round(confidence, 4) if male + female >= 100 else 0


def contact_salutations(db):
    model = {
        name: ("M" if male > female else "F", confidence)
        for name, male, female, confidence in build_name_model(db)
    }
    overrides = c.group_by(set(_read_name_records(db, "name_overrides", 2)), 0)
    for row in (row for row in db.queued_runs if row.parent_queued_run_id is None):
        name = c.trim(string(obj(row.context_variables), "first_name", "")).lower()
        sex, confidence = model.get(name, (None, 0))
        source = (
            "model" if confidence >= Fraction("0.85") else "guess" if sex else "unknown"
        )
        if source != "model" and len(overrides[name]) == 1:
            source, sex = "override", overrides[name][0][1]
        yield row.queued_run_id, name, source, {"M": "Mr.", "F": "Ms.", None: "Dear"}[
            sex
        ]
