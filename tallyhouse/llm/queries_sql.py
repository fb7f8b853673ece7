"""Independent DuckDB reference implementations for testing the corpus queries that can be expressed in SQL."""

NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
),
placed as (select doc_id, len(words) as n_words, unnest(words) as word, unnest(words[2:]) as following from worded),
shingles as (
    select distinct doc_id, concat_ws(' ', word, following) as shingle
    from placed where following is not null or n_words = 1
),
sizes as (select doc_id, count(*) as n from shingles group by doc_id),
shared as (
    select a.doc_id as one, b.doc_id as other, count(*) as n
    from shingles a join shingles b using (shingle) group by all
),
links as (
    select one, other from shared join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),
reached(doc_id, other) as (
    select doc_id, doc_id from documents
    union
    select reached.doc_id, links.other from reached join links on links.one = reached.other
),
components as (select doc_id, min(other) as component_id from reached group by doc_id)
select doc_id, coalesce(n, 0) as n_shingles, component_id, doc_id = component_id as kept
from documents join components using (doc_id) left join sizes using (doc_id)
"""

URL_VERDICTS_SQL = """
with rules(verdict, host, path) as (
    values ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
located as (
    select page_id,
           translate(
               regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) as host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
),
decided as (
    select *, (
        select arg_max({'rule': r.host || r.path, 'verdict': r.verdict}, length(r.host || r.path)) from rules r
        where ends_with('.' || located.host, '.' || r.host) and starts_with(located.path, r.path)
    ) as winner
    from located
)
select page_id, host, path, winner.rule as rule, coalesce(winner.verdict, 'allow') as verdict from decided
"""
