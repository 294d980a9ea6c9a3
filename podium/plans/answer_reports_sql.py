"""Reference SQL for the reports on questions and answers, over views named after the tables."""

from podium.plans.community_sql import SEGMENT_USERS_SQL

SUGGEST_ANSWERERS_SQL = r"""
WITH tagged AS (
    SELECT DISTINCT post_id AS question_id, unnest(regexp_extract_all(tags, '<([^>]+)>', 1)) AS tag
    FROM forum_posts WHERE post_type_id = 1
), points AS (
    SELECT owner_user_id AS user_id, tag, sum(score)::BIGINT AS points
    FROM forum_posts JOIN tagged ON parent_id = question_id WHERE post_type_id = 2 GROUP BY ALL
), strengths AS (
    SELECT question_id, user_id, max(points) AS strength, min_by(tag, (-points, tag)) AS tag
    FROM tagged JOIN forum_posts ON question_id = post_id JOIN points USING (tag)
    WHERE closed_date IS NULL AND user_id IN (SELECT user_id FROM members) AND user_id <> -1
      AND user_id IS DISTINCT FROM owner_user_id
      AND post_id NOT IN (SELECT parent_id FROM forum_posts WHERE post_type_id = 2 AND parent_id IS NOT NULL)
    GROUP BY ALL HAVING max(points) > 0
)
SELECT question_id, (row_number() OVER (PARTITION BY question_id ORDER BY strength DESC, user_id))::INT AS rank,
       user_id, strength, tag
FROM strengths QUALIFY rank <= 5
"""

SEGMENT_OUTCOMES_SQL = f"""
WITH segments AS ({SEGMENT_USERS_SQL}), written AS (
    SELECT p.owner_user_id AS user_id, p.post_type_id AS kind, p.score,
           p.post_type_id = 2 AND coalesce(q.accepted_answer_id = p.post_id, false) AS accepted
    FROM forum_posts AS p LEFT JOIN forum_posts AS q ON q.post_id = p.parent_id
)
SELECT label, count(DISTINCT user_id) AS users, count(*) FILTER (kind = 1) AS questions,
       count(*) FILTER (kind = 2) AS answers, count(*) FILTER (accepted) AS accepted_answers,
       avg(score) FILTER (kind = 2) AS mean_answer_score
FROM segments LEFT JOIN written USING (user_id) GROUP BY label
"""
