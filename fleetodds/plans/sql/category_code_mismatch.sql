WITH codes AS ($raw_category_codes),
train AS (FROM codes WHERE dataset = 'train')
SELECT score.feature, score.category, score.code AS score_code, own.code AS train_code,
       other.category AS read_as, score.row_count AS scoring_rows
FROM codes AS score
LEFT JOIN train AS own ON own.feature = score.feature AND own.category = score.category
LEFT JOIN train AS other ON other.feature = score.feature AND other.code = score.code
WHERE score.dataset = 'score' AND score.code IS DISTINCT FROM own.code
