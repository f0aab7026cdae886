-- uses: ranked_importances
SELECT * FROM ranked_importances WHERE rank_no <= 10
