"""Reference SQL for the dump loaders and jobs, as an independent statement of
what each returns.

The statements run on DuckDB over views ``dump_lines`` and ``award_catalog``.
DuckDB's regular expressions treat ``\\s`` and ``[^"]`` as Java's do for the
characters the dumps contain (space, tab, CR, LF).
"""

from podium.plans import community_sql as base

_PIECES = r"""
cut AS (
    SELECT line_id, dump,
           list_filter(string_split(line, CASE WHEN dump = 'Badges' THEN '>' ELSE '/>' END),
                       lambda x: NOT regexp_matches(x, '^\s*$')) AS kept
    FROM dump_lines
),
pieces AS (
    SELECT line_id, dump, CAST(generate_subscripts(kept, 1) AS INT) AS record_no,
           unnest(kept) AS record
    FROM cut
)"""


def _attr(name: str) -> str:
    return (f"CASE WHEN regexp_matches(record, '\\s{name}=\"[^\"]*\"') "
            f"THEN regexp_extract(record, '\\s{name}=\"([^\"]*)\"', 1) END")


def _num(name: str) -> str:
    v = _attr(name)
    return f"CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END"


_PARSED = f"""
parsed AS (
    SELECT line_id, dump, record_no, record, contains(record, '<row') AS is_row,
           CASE WHEN dump = 'Users' THEN {_num('Id')}
                WHEN dump = 'Badges' THEN {_num('UserId')} END AS user_id,
           {_num('Reputation')} AS reputation, {_num('UpVotes')} AS up_votes,
           {_num('DownVotes')} AS down_votes,
           regexp_matches(record, '\\sOwnerUserId="[^"]*"') AS has_owner,
           {_num('OwnerUserId')} AS owner_user_id,
           {_attr('Name')} AS name
    FROM pieces
),
classified AS (
    SELECT *,
           CASE WHEN NOT is_row THEN 'not_a_row'
                WHEN dump = 'Users' AND user_id IS NOT NULL AND reputation IS NOT NULL
                     AND up_votes IS NOT NULL AND down_votes IS NOT NULL THEN NULL
                WHEN dump = 'Posts' AND (NOT has_owner OR owner_user_id IS NOT NULL) THEN NULL
                WHEN dump = 'Badges' AND user_id IS NOT NULL AND name IS NOT NULL THEN NULL
                ELSE 'bad_attribute' END AS reason
    FROM parsed
)"""

_DUMP_USERS = """
dump_users AS (
    SELECT line_id, record_no, user_id, reputation, up_votes, down_votes
    FROM classified WHERE dump = 'Users' AND reason IS NULL
)"""
_DUMP_POSTS = """
dump_posts AS (
    SELECT line_id, record_no, owner_user_id FROM classified
    WHERE dump = 'Posts' AND reason IS NULL
)"""
_DUMP_AWARDS = """
dump_awards AS (
    SELECT line_id, record_no, user_id, name FROM classified
    WHERE dump = 'Badges' AND reason IS NULL
)"""
_DUMP_SCORED = """
scored AS (
    SELECT a.user_id, CASE WHEN c.badge_type = 0 THEN 'question' ELSE 'answer' END AS category,
           c.tier
    FROM dump_awards a JOIN cat c ON a.name = c.name WHERE c.tier IN (1, 2, 3)
)"""
_DUMP_BASE = (_PIECES, _PARSED)


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",".join(parts) + "\n"


SPLIT_DUMP_RECORDS_SQL = _with(_PIECES) + "SELECT line_id, dump, record_no, record FROM pieces"

LOAD_MEMBER_DUMP_SQL = _with(*_DUMP_BASE, _DUMP_USERS) + "SELECT * FROM dump_users"

LOAD_POST_DUMP_SQL = _with(*_DUMP_BASE, _DUMP_POSTS) + "SELECT * FROM dump_posts"

LOAD_AWARD_DUMP_SQL = _with(*_DUMP_BASE, _DUMP_AWARDS) + "SELECT * FROM dump_awards"

QUARANTINE_DUMP_REJECTS_SQL = _with(*_DUMP_BASE) + """
SELECT line_id, record_no, dump, record, reason FROM classified WHERE reason IS NOT NULL"""

INGEST_DUMP_TABLES_SQL = _with(*_DUMP_BASE) + """
SELECT dump, CAST(count(*) AS BIGINT) AS pieces,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS loaded,
       CAST(count(*) FILTER (WHERE reason = 'not_a_row') AS BIGINT) AS not_a_row,
       CAST(count(*) FILTER (WHERE reason = 'bad_attribute') AS BIGINT) AS bad_attribute
FROM classified GROUP BY dump"""

BADGE_COUNT_JOB_SQL = _with(base._CATALOG, *_DUMP_BASE, _DUMP_AWARDS, _DUMP_SCORED,
                            base._SWAPPED) + """
SELECT user_id, q_bronze, q_silver, q_gold, a_bronze, a_silver, a_gold FROM counts"""

BADGE_COUNT_ALT_JOB_SQL = _with(base._CATALOG, *_DUMP_BASE, _DUMP_AWARDS, _DUMP_SCORED,
                                base._COUNTS) + "SELECT * FROM counts"

USER_BADGE_NAME_COUNT_JOB_SQL = _with(*_DUMP_BASE, _DUMP_AWARDS) + """
SELECT user_id, name, CAST(count(*) AS BIGINT) AS award_count FROM dump_awards
GROUP BY user_id, name"""

_DUMP_POST_COUNTS = """
pc AS (
    SELECT owner_user_id AS user_id, CAST(count(*) AS BIGINT) AS post_count
    FROM dump_posts WHERE owner_user_id IS NOT NULL GROUP BY owner_user_id
)"""

POST_COUNT_JOB_SQL = _with(*_DUMP_BASE, _DUMP_POSTS, _DUMP_POST_COUNTS) + "SELECT * FROM pc"

_DUMP_MEMBERS = """
mem AS (
    SELECT user_id, arg_min(reputation, line_id * 1000000 + record_no) AS reputation,
           arg_min(up_votes, line_id * 1000000 + record_no) AS up_votes,
           arg_min(down_votes, line_id * 1000000 + record_no) AS down_votes
    FROM dump_users GROUP BY user_id
)"""
_DUMP_PROFILE_BASE = (base._CATALOG, *_DUMP_BASE, _DUMP_USERS, _DUMP_POSTS, _DUMP_AWARDS,
                      _DUMP_SCORED, base._SWAPPED, _DUMP_MEMBERS, _DUMP_POST_COUNTS,
                      base._PROFILES)

PROFILE_JOIN_JOB_SQL = _with(*_DUMP_PROFILE_BASE) + (
    f"SELECT {base.PROFILE_COLUMNS_SQL} FROM profiles"
)

_DUMP_FIT_BASE = (*_DUMP_PROFILE_BASE, base._FEATURES, base._SEEDS, base._ROUND0, base._ROUNDS)

KMEANS_REPORT_JOB_SQL = _with(*_DUMP_FIT_BASE, base._SUMMARY) + """
SELECT s.cluster, s.vote_ratio, s.post_ratio, s.question_ratio, s.answer_ratio, s.size,
       e.exemplar_user_id
FROM summary s LEFT JOIN (
    SELECT cluster, min(user_id) AS exemplar_user_id FROM rounds WHERE r = 1000 GROUP BY cluster
) e ON s.cluster = e.cluster"""

SEGMENT_USERS_FROM_DUMPS_SQL = _with(*_DUMP_FIT_BASE, base._SUMMARY) + """
, labels AS (
    SELECT cluster,
           CASE WHEN score > (SELECT score FROM summary s2 WHERE s2.cluster <> summary.cluster)
                  OR (score = (SELECT score FROM summary s2 WHERE s2.cluster <> summary.cluster)
                      AND cluster = 1)
                THEN 'Good' ELSE 'Bad' END AS label
    FROM summary
)
SELECT r.user_id, r.cluster, l.label
FROM rounds r JOIN labels l ON r.cluster = l.cluster WHERE r.r = 1000"""
