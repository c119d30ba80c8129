"""The corpus reports that DuckDB SQL can state, by comparing everything with everything."""

_LOWERED = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
)"""
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

NEAR_DUPLICATE_GROUPS = f"""
with recursive
sets as (
    select doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        for i in generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) as shingles
    from (select doc_id, {_SPACED_WORDS} as words from documents)
),
members as (select doc_id, len(shingles) as size, unnest(shingles) as shingle from sets),
links as (
    select a.doc_id as one, b.doc_id as other from members a join members b using (shingle)
    group by one, other, a.size, b.size having 100 * count() >= 75 * (a.size + b.size - count())
),
reachable as (
    select doc_id, doc_id as reached from documents
    union select doc_id, other from reachable join links on reached = one
)
select doc_id, len(shingles) as n_shingles, min(reached) as component_id,
       doc_id = component_id as kept
from sets join reachable using (doc_id) group by doc_id, n_shingles
"""

BENCHMARK_OVERLAP = f"""
with
texts as (select doc_id, {_PLAIN_WORDS} as words from documents),
windows as (
    select item_id, least(len(words), 13) as width, unnest([
        array_to_string(words[i:i + 12], ' ') for i in generate_series(1, len(words) - width + 1)
    ]) as phrase
    from (select item_id, {_PLAIN_WORDS} as words from benchmark) where len(words) > 0
),
phrases as (
    select doc_id, width, unnest([
        {{'place': i, 'phrase': array_to_string(words[i:i + width - 1], ' ')}}
        for i in generate_series(1, len(words) - width + 1)
    ], recursive := true)
    from texts, (select distinct width from windows)
),
hits as (
    select doc_id, count(distinct place) as n_hit,
           list_sort(list_distinct(list(item_id::varchar))) as items
    from (
        select doc_id, item_id, unnest(range(place, place + width)) as place
        from phrases join windows using (phrase, width)
    )
    group by doc_id
)
select doc_id, len(words) as n_words, coalesce(hits.n_hit, 0) as n_hit,
       coalesce(len(items), 0) as n_items,
       sha256(coalesce(array_to_string(items, ','), '')) as items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) as contaminated
from texts left join hits using (doc_id)
"""

LETTER_RUNS = rf"""(
    select doc_id, unnest(regexp_extract_all({_LOWERED}, '[a-z\x{{C0}}-\x{{FF}}]+')) as word
    from documents
)"""


def build_variants_sql(occurrences: str) -> str:
    """Near words are found by another way here: what is left of each without one code point."""
    return f"""
    with recursive
    words as (
        select word, count() as n from {occurrences} where length(word) >= 6
        group by word having n >= 5
    ),
    gaps as (
        select word, place, word[:place - 1] || word[place + 1:] as rest
        from (select word, unnest(generate_series(1, length(word))) as place from words)
    ),
    pairs(word, other) as (
        select a.word, b.word from gaps a join gaps b using (place, rest) where a.word <> b.word
        union select gaps.word, rest from gaps join words on rest = words.word
        union select rest, gaps.word from gaps join words on rest = words.word
    ),
    near as (
        select pairs.word, count() as n_near, first(other order by n desc, other) as best,
               max(n) as best_n
        from pairs join words on other = words.word group by pairs.word
    ),
    forms as (
        select word, n, coalesce(n_near, 0) as n_near, if(best_n >= 5 * n, best, null) as form,
               if(best_n >= 5 * n, best_n, null) as form_n
        from words left join near using (word)
    ),
    chains as (
        select word, word as root, form as following from forms
        union all
        select chains.word, forms.word, form from chains join forms on following = forms.word
    )
    select word, form, root, n, n_near, form_n from forms join chains using (word)
    where following is null
    """


WORD_VARIANTS = build_variants_sql(LETTER_RUNS)
