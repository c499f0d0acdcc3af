-- uses: district_scores
SELECT score_name,
       row_number() OVER (PARTITION BY score_name ORDER BY score DESC, arrondissement)::INTEGER AS ranking,
       arrondissement, score
FROM (UNPIVOT district_scores ON score_iau, score_iqv, score_imm INTO NAME score_name VALUE score)
QUALIFY ranking <= 5
