"""DuckDB SQL reference implementations of selected queries over the corpus tables."""

URL_VERDICTS = r"""
with site_rules(host, path, verdict) as (
    values ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), patterns(pattern) as (
    values ('^adult-x^'), ('^porn^'), ('^xxx^'), ('^casino^'), ('^free^bets^'), ('^cheap^pills^'), ('^viagra^'),
           ('^ads^track*'), ('^adserver^'), ('^spam^farm^'), ('^link^farm^')
), parts as (
    select page_id,
           translate(coalesce(url, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as lower_url,
           regexp_extract(lower_url, '://([^/?#]*)', 1) as host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
), by_site as (
    select page_id, r.host || r.path as rule, r.verdict
    from parts p join site_rules r on ends_with('.' || p.host, '.' || r.host) and starts_with(p.path, r.path)
    qualify row_number() over (partition by page_id order by length(rule) desc) = 1
), by_pattern as (
    select page_id, pattern
    from parts join patterns
      on regexp_matches(lower_url, replace(replace(pattern, '*', '.*'), '^', '(\A|[^a-z0-9]|\z)'))
    qualify row_number() over (partition by page_id order by length(pattern) desc, pattern desc) = 1
)
select page_id, host, path, rule, coalesce(verdict, if(pattern is null, 'allow', 'block')) as verdict, pattern
from parts left join by_site using (page_id) left join by_pattern using (page_id)
"""

ARCHIVE_ROUND_TRIPS = """
with payloads as (
    select page_id, url, strlen(coalesce(html, '')) as payload_bytes, sha256(coalesce(html, '')) as payload_digest
    from pages
), referred as (
    select *, if(payload_bytes >= 100, nullif(min(page_id) over (partition by payload_digest), page_id), null) as first
    from payloads
)
select page_id, payload_bytes, payload_digest, if(first is null, 'response', 'revisit') as record_type,
       first as refers_to, url
from referred
"""
