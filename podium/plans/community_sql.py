"""Reference SQL for the table-folder reports, as an independent statement of
what each one returns.

The statements run on DuckDB over views named after the tables (``members``,
``forum_posts``, ``awards``, ``award_catalog``).  They are written naively, row
by row where that is clearer, and the test suite compares every report with its
statement.  DuckDB's ``//`` truncates toward zero like Spark's ``div``.
"""

# Counting catalogue entry per name (highest catalog_id) and distinct awards.
_CATALOG = """
cat AS (
    SELECT name,
           max(catalog_id) AS catalog_id,
           arg_max(badge_type, catalog_id) AS badge_type,
           arg_max(tier, catalog_id) AS tier
    FROM award_catalog GROUP BY name
)"""
_AWARDS = """
dist_awards AS (
    SELECT award_id, min(user_id) AS user_id, min(name) AS name
    FROM awards GROUP BY award_id
)"""
_SCORED = """
scored AS (
    SELECT a.award_id, a.user_id, a.name,
           CASE WHEN c.badge_type = 0 THEN 'question' ELSE 'answer' END AS category,
           c.tier
    FROM dist_awards a JOIN cat c ON a.name = c.name
    WHERE c.tier IN (1, 2, 3)
)"""


def _counters(q: str, a: str) -> str:
    parts = []
    for prefix, category in ((q, "question"), (a, "answer")):
        for tier, label in ((1, "bronze"), (2, "silver"), (3, "gold")):
            parts.append(
                f"CAST(count(*) FILTER (WHERE category = '{category}' AND tier = {tier}) AS BIGINT)"
                f" AS {prefix}_{label}"
            )
    return ", ".join(parts)


_COUNTS = f"""
counts AS (
    SELECT user_id, {_counters('q', 'a')}
    FROM scored GROUP BY user_id
)"""
_SWAPPED = f"""
counts AS (
    SELECT user_id, {_counters('a', 'q')}
    FROM scored GROUP BY user_id
)"""
_MEMBERS = """
mem AS (
    SELECT user_id, min(reputation) AS reputation, min(up_votes) AS up_votes,
           min(down_votes) AS down_votes
    FROM members GROUP BY user_id
)"""
_POSTS = """
pc AS (
    SELECT owner_user_id AS user_id, CAST(count(*) AS BIGINT) AS post_count
    FROM forum_posts WHERE owner_user_id IS NOT NULL GROUP BY owner_user_id
)"""
_PROFILES = """
profiles AS (
    SELECT m.user_id, m.reputation, m.up_votes, m.down_votes,
           c.q_bronze, c.q_silver, c.q_gold, c.a_bronze, c.a_silver, c.a_gold,
           p.post_count, m.reputation // p.post_count AS post_ratio
    FROM mem m JOIN counts c ON m.user_id = c.user_id JOIN pc p ON m.user_id = p.user_id
)"""
_FEATURES = """
feats AS (
    SELECT user_id, vote_ratio, post_ratio, question_ratio, answer_ratio,
           vote_ratio + post_ratio + question_ratio + answer_ratio AS score
    FROM (
        SELECT user_id, up_votes - down_votes AS vote_ratio, post_ratio,
               (q_bronze + 2 * q_silver + 3 * q_gold) // 6 AS question_ratio,
               (a_bronze + 2 * a_silver + 3 * a_gold) // 6 AS answer_ratio
        FROM profiles
    )
)"""
_SEEDS = """
seed1 AS (
    SELECT user_id, score FROM feats ORDER BY md5('50:' || user_id), user_id LIMIT 1
),
seed2 AS (
    SELECT user_id, score FROM feats WHERE score <> (SELECT score FROM seed1)
    ORDER BY md5('100:' || user_id), user_id LIMIT 1
)"""
_ROUND0 = """
round0 AS (
    SELECT f.*, CASE WHEN abs(f.score - (SELECT score FROM seed1))
                          < abs(f.score - (SELECT score FROM seed2)) THEN 1 ELSE 2 END AS cluster
    FROM feats f
)"""
# Every round of the two-means, one row per (round, user).
_ROUNDS = """
rounds AS (
    SELECT 0 AS r, user_id, vote_ratio, post_ratio, question_ratio, answer_ratio, score, cluster
    FROM round0
    UNION ALL
    SELECT r + 1, user_id, vote_ratio, post_ratio, question_ratio, answer_ratio, score,
           CASE WHEN abs(score - c1) < abs(score - c2) THEN 1
                WHEN abs(score - c2) < abs(score - c1) THEN 2
                ELSE cluster END
    FROM (
        SELECT *, max(CASE WHEN cluster = 1 THEN cs END) OVER () AS c1,
                  max(CASE WHEN cluster = 2 THEN cs END) OVER () AS c2
        FROM (
            SELECT *,
                   sum(vote_ratio) OVER w // count(*) OVER w
                   + sum(post_ratio) OVER w // count(*) OVER w
                   + sum(question_ratio) OVER w // count(*) OVER w
                   + sum(answer_ratio) OVER w // count(*) OVER w AS cs
            FROM rounds WHERE r < 1000
            WINDOW w AS (PARTITION BY cluster)
        )
    )
)"""


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",".join(parts) + "\n"


_BASE = (_CATALOG, _AWARDS, _SCORED, _COUNTS)
_PROFILE_BASE = (*_BASE, _MEMBERS, _POSTS, _PROFILES)
_FIT_BASE = (*_PROFILE_BASE, _FEATURES, _SEEDS, _ROUND0, _ROUNDS)

PROFILE_COLUMNS_SQL = (
    "user_id, reputation, up_votes, down_votes, q_bronze, q_silver, q_gold, "
    "a_bronze, a_silver, a_gold, post_count, post_ratio"
)

CATALOG_RESOLVED_SQL = _with(_CATALOG) + """
SELECT name, catalog_id,
       CASE WHEN badge_type = 0 THEN 'question' ELSE 'answer' END AS category,
       tier, tier IN (1, 2, 3) AS scoring
FROM cat"""

CLASSIFY_AWARDS_SQL = _with(_CATALOG, _AWARDS, _SCORED) + """
SELECT award_id, user_id, name, category, tier FROM scored"""

AWARD_INDICATORS_SQL = _with(_CATALOG, _AWARDS, _SCORED) + """
SELECT award_id, user_id,
       CAST(category = 'question' AND tier = 1 AS INT) AS q_bronze,
       CAST(category = 'question' AND tier = 2 AS INT) AS q_silver,
       CAST(category = 'question' AND tier = 3 AS INT) AS q_gold,
       CAST(category = 'answer' AND tier = 1 AS INT) AS a_bronze,
       CAST(category = 'answer' AND tier = 2 AS INT) AS a_silver,
       CAST(category = 'answer' AND tier = 3 AS INT) AS a_gold
FROM scored"""

BADGE_TIER_COUNTS_SQL = _with(*_BASE) + "SELECT * FROM counts"

BADGE_TIER_COUNTS_SWAPPED_SQL = _with(_CATALOG, _AWARDS, _SCORED, _SWAPPED) + """
SELECT user_id, q_bronze, q_silver, q_gold, a_bronze, a_silver, a_gold FROM counts"""

USER_BADGE_COUNTS_SQL = _with(_AWARDS) + """
SELECT user_id, name, CAST(count(*) AS BIGINT) AS award_count
FROM dist_awards GROUP BY user_id, name"""

TOP_BADGES_PER_USER_SQL = _with(_CATALOG, _AWARDS, _SCORED) + """
SELECT user_id, rank, name, award_count FROM (
    SELECT user_id, name, award_count,
           row_number() OVER (PARTITION BY user_id ORDER BY award_count DESC, name) AS rank
    FROM (SELECT user_id, name, CAST(count(*) AS BIGINT) AS award_count
          FROM scored GROUP BY user_id, name)
) WHERE rank <= 3"""

UNSCORED_AWARDS_SQL = _with(_CATALOG, _AWARDS) + """
SELECT a.name, CAST(count(*) AS BIGINT) AS award_count, bool_or(c.name IS NOT NULL) AS listed
FROM dist_awards a LEFT JOIN cat c ON a.name = c.name
WHERE c.name IS NULL OR c.tier NOT IN (1, 2, 3)
GROUP BY a.name"""

POST_COUNTS_SQL = _with(_POSTS) + "SELECT user_id, post_count FROM pc"

POST_COUNTS_BY_TYPE_SQL = """
SELECT owner_user_id AS user_id,
       CAST(count(*) FILTER (WHERE post_type_id = 1) AS BIGINT) AS questions,
       CAST(count(*) FILTER (WHERE post_type_id = 2) AS BIGINT) AS answers,
       CAST(count(*) FILTER (WHERE post_type_id IS NULL OR post_type_id NOT IN (1, 2))
            AS BIGINT) AS other_posts,
       CAST(count(*) AS BIGINT) AS post_count
FROM forum_posts WHERE owner_user_id IS NOT NULL GROUP BY owner_user_id"""

UNOWNED_POST_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE owner_user_id IS NULL) AS BIGINT) AS unowned_posts
FROM forum_posts"""

SAMPLE_POST_COUNTS_PREVIEW_SQL = _with(_POSTS) + """
SELECT user_id, post_count FROM pc ORDER BY md5('33:' || user_id), user_id LIMIT 100"""

USERS_WITH_BADGE_COUNTS_SQL = _with(*_BASE, _MEMBERS) + """
SELECT m.user_id, m.reputation, m.up_votes, m.down_votes,
       c.q_bronze, c.q_silver, c.q_gold, c.a_bronze, c.a_silver, c.a_gold
FROM mem m JOIN counts c ON m.user_id = c.user_id"""

USERS_WITH_POST_COUNTS_SQL = _with(*_BASE, _MEMBERS, _POSTS) + """
SELECT m.user_id, m.reputation, m.up_votes, m.down_votes,
       c.q_bronze, c.q_silver, c.q_gold, c.a_bronze, c.a_silver, c.a_gold, p.post_count
FROM mem m JOIN counts c ON m.user_id = c.user_id JOIN pc p ON m.user_id = p.user_id"""

REPUTATION_PER_POST_SQL = _with(_MEMBERS, _POSTS) + """
SELECT m.user_id, m.reputation, p.post_count, m.reputation // p.post_count AS post_ratio
FROM mem m JOIN pc p ON m.user_id = p.user_id"""

VOTE_DIFFERENCE_SQL = _with(_MEMBERS) + """
SELECT user_id, up_votes - down_votes AS vote_ratio FROM mem"""

BADGE_RATIOS_SQL = _with(*_BASE) + """
SELECT user_id,
       (q_bronze + 2 * q_silver + 3 * q_gold) // 6 AS question_ratio,
       (a_bronze + 2 * a_silver + 3 * a_gold) // 6 AS answer_ratio
FROM counts"""

BUILD_PROFILES_SQL = _with(*_PROFILE_BASE) + f"SELECT {PROFILE_COLUMNS_SQL} FROM profiles"

SAMPLE_PROFILES_PREVIEW_SQL = _with(*_PROFILE_BASE) + f"""
SELECT {PROFILE_COLUMNS_SQL} FROM profiles ORDER BY md5('33:' || user_id), user_id LIMIT 100"""

USER_FEATURES_SQL = _with(*_PROFILE_BASE, _FEATURES) + "SELECT * FROM feats"

PROFILE_DESCRIPTIONS_SQL = _with(*_PROFILE_BASE) + """
SELECT user_id,
       printf('UserId=%d, Reputation=%d PostCount=%d PostRatio=%d UpVotes=%d DownVotes=%d '
              || 'Questions={Bronze=%d Silver=%d Gold=%d} Answers={Bronze=%d Silver=%d Gold=%d}',
              user_id, reputation, post_count, post_ratio, up_votes, down_votes,
              q_bronze, q_silver, q_gold, a_bronze, a_silver, a_gold) AS description
FROM profiles"""

EXPORT_BADGE_COUNTS_TEXT_SQL = _with(*_BASE) + """
SELECT printf('(UserId="%d",Questions={Bronze="%d" Silver="%d" Gold="%d"} '
              || 'Answers={Bronze="%d" Silver="%d" Gold="%d"})',
              user_id, q_bronze, q_silver, q_gold, a_bronze, a_silver, a_gold) AS line
FROM counts"""

EXPORT_BADGE_COUNTS_LIVE_LAYOUT_SQL = _with(_CATALOG, _AWARDS, _SCORED, _SWAPPED) + """
SELECT CASE WHEN q_bronze + q_silver + q_gold + a_bronze + a_silver + a_gold = 1
            THEN printf('(UserId="%d",Questions={Bronze=%d Silver=%d Gold=%d} '
                        || 'Answers={Bronze=%d Silver=%d Gold=%d})',
                        user_id, q_bronze, q_silver, q_gold, a_bronze, a_silver, a_gold)
            ELSE printf('(UserId="%d",Questions={Bronze="%d" Silver="%d" Gold="%d"} '
                        || 'Answers={Bronze="%d" Silver="%d" Gold="%d"})',
                        user_id, q_bronze, q_silver, q_gold, a_bronze, a_silver, a_gold)
       END AS line
FROM counts"""

EXPORT_BADGE_COUNTS_WORDS_SQL = _with(*_BASE) + """
SELECT printf('(UserId="%d",Questions Bronze %d Questions Silver %d Questions Gold %d '
              || 'Answers Bronze %d Answers Silver %d Answers Gold %d)',
              user_id, q_bronze, q_silver, q_gold, a_bronze, a_silver, a_gold) AS line
FROM counts"""

EXPORT_POST_COUNTS_TEXT_SQL = _with(_POSTS) + """
SELECT printf('(UserId="%d",PostCount="%d")', user_id, post_count) AS line FROM pc"""

EXPORT_USER_BADGE_COUNTS_TEXT_SQL = _with(_AWARDS) + """
SELECT printf('(UserId="%d" Name="%s" ,%d)', user_id, name, count(*)) AS line
FROM dist_awards GROUP BY user_id, name"""

EXPORT_PROFILES_TEXT_SQL = _with(*_PROFILE_BASE) + """
SELECT printf('(UserId="%d",Reputation="%d" UpVotes="%d" DownVotes="%d" '
              || 'Questions={Bronze="%d" Silver="%d" Gold="%d"} '
              || 'Answers={Bronze="%d" Silver="%d" Gold="%d"} PostCount="%d" PostRatio="%d")',
              user_id, reputation, up_votes, down_votes, q_bronze, q_silver, q_gold,
              a_bronze, a_silver, a_gold, post_count, post_ratio) AS line
FROM profiles"""

PICK_SEEDS_SQL = _with(*_PROFILE_BASE, _FEATURES, _SEEDS) + """
SELECT 1 AS seed, user_id, score FROM seed1
UNION ALL
SELECT 2 AS seed, user_id, score FROM seed2"""

DISTANCE_TO_SEEDS_SQL = _with(*_PROFILE_BASE, _FEATURES, _SEEDS) + """
SELECT user_id, abs(score - (SELECT score FROM seed1)) AS d1,
       abs(score - (SELECT score FROM seed2)) AS d2
FROM feats"""

ASSIGN_INITIAL_CLUSTERS_SQL = _with(*_PROFILE_BASE, _FEATURES, _SEEDS, _ROUND0) + """
SELECT user_id, cluster FROM round0"""

_CENTRES_OF = """
SELECT cluster,
       sum(vote_ratio) // count(*) AS vote_ratio, sum(post_ratio) // count(*) AS post_ratio,
       sum(question_ratio) // count(*) AS question_ratio,
       sum(answer_ratio) // count(*) AS answer_ratio
FROM {source} GROUP BY cluster"""

FIRST_ROUND_CENTROIDS_SQL = _with(*_PROFILE_BASE, _FEATURES, _SEEDS, _ROUND0) + f"""
SELECT c.cluster, CAST(vote_ratio AS BIGINT) AS vote_ratio, CAST(post_ratio AS BIGINT) AS post_ratio,
       CAST(question_ratio AS BIGINT) AS question_ratio, CAST(answer_ratio AS BIGINT) AS answer_ratio,
       CAST(vote_ratio + post_ratio + question_ratio + answer_ratio AS BIGINT) AS score,
       CAST(s.size AS BIGINT) AS size
FROM ({_CENTRES_OF.format(source='round0')}) c
JOIN (SELECT cluster, count(*) AS size FROM round0 GROUP BY cluster) s ON c.cluster = s.cluster"""

REASSIGN_ONCE_SQL = _with(*_PROFILE_BASE, _FEATURES, _SEEDS, _ROUND0) + f"""
, centres AS ({_CENTRES_OF.format(source='round0')}),
c AS (
    SELECT max(CASE WHEN cluster = 1 THEN vote_ratio + post_ratio + question_ratio + answer_ratio END) AS c1,
           max(CASE WHEN cluster = 2 THEN vote_ratio + post_ratio + question_ratio + answer_ratio END) AS c2
    FROM centres
)
SELECT user_id,
       CASE WHEN abs(score - c1) < abs(score - c2) THEN 1
            WHEN abs(score - c2) < abs(score - c1) THEN 2 ELSE cluster END AS cluster
FROM round0, c"""

FIT_TWO_MEANS_SQL = _with(*_FIT_BASE) + """
SELECT user_id, score, cluster FROM rounds WHERE r = 1000"""

_SUMMARY = f"""
summary AS (
    SELECT c.cluster, CAST(vote_ratio AS BIGINT) AS vote_ratio,
           CAST(post_ratio AS BIGINT) AS post_ratio,
           CAST(question_ratio AS BIGINT) AS question_ratio,
           CAST(answer_ratio AS BIGINT) AS answer_ratio,
           CAST(vote_ratio + post_ratio + question_ratio + answer_ratio AS BIGINT) AS score,
           CAST(coalesce(s.size, 0) AS BIGINT) AS size
    FROM ({_CENTRES_OF.format(source='(SELECT * FROM rounds WHERE r = 999)')}) c
    LEFT JOIN (SELECT cluster, count(*) AS size FROM rounds WHERE r = 1000 GROUP BY cluster) s
      ON c.cluster = s.cluster
)"""

CLUSTER_SUMMARY_SQL = _with(*_FIT_BASE, _SUMMARY) + "SELECT * FROM summary"

LABEL_USERS_SQL = _with(*_FIT_BASE, _SUMMARY) + """
SELECT cluster,
       CASE WHEN score > (SELECT score FROM summary s2 WHERE s2.cluster <> summary.cluster)
              OR (score = (SELECT score FROM summary s2 WHERE s2.cluster <> summary.cluster)
                  AND cluster = 1)
            THEN 'Good' ELSE 'Bad' END AS label
FROM summary"""

SEGMENT_USERS_SQL = _with(*_FIT_BASE, _SUMMARY) + """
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

ROUNDS_TO_STABLE_SQL = _with(*_FIT_BASE) + """
SELECT CAST(min(r) AS INT) AS stable_round FROM (
    SELECT a.r FROM rounds a JOIN rounds b ON a.user_id = b.user_id AND b.r = a.r - 1
    WHERE a.r >= 1 GROUP BY a.r HAVING bool_and(a.cluster = b.cluster)
)"""

_EXEMPLARS = """
exemplars AS (
    SELECT e.cluster, e.user_id,
           printf('UserId=%d, Reputation=%d PostCount=%d PostRatio=%d UpVotes=%d DownVotes=%d '
                  || 'Questions={Bronze=%d Silver=%d Gold=%d} Answers={Bronze=%d Silver=%d Gold=%d}',
                  p.user_id, p.reputation, p.post_count, p.post_ratio, p.up_votes, p.down_votes,
                  p.q_bronze, p.q_silver, p.q_gold, p.a_bronze, p.a_silver, p.a_gold) AS description
    FROM (SELECT cluster, min(user_id) AS user_id FROM rounds WHERE r = 1000 GROUP BY cluster) e
    JOIN profiles p ON p.user_id = e.user_id
)"""

CLUSTER_EXEMPLARS_SQL = _with(*_FIT_BASE, _EXEMPLARS) + "SELECT * FROM exemplars"

CLUSTER_REPORT_LINES_SQL = _with(*_FIT_BASE, _SUMMARY, _EXEMPLARS) + """
SELECT CAST(cluster AS INT) AS line_no, description AS line FROM exemplars
UNION ALL
SELECT CAST(1 + 2 * cluster AS INT), printf('%d %d %d %d', vote_ratio, post_ratio, question_ratio, answer_ratio)
FROM summary
UNION ALL
SELECT CAST(2 + 2 * cluster AS INT), printf('There are %d users in group %d', size, cluster)
FROM summary"""

POSTS_AT_AWARD_SQL = """
SELECT award_id, user_id, date AT TIME ZONE 'UTC' AS date, count(post_id) AS posts_before,
       arg_max(post_id, (creation_date, post_id)) FILTER (post_id IS NOT NULL) AS last_post_id
FROM (SELECT DISTINCT award_id, user_id, date FROM awards) AS a
LEFT JOIN forum_posts ON owner_user_id = user_id AND creation_date <= date
GROUP BY ALL
"""
