-- The features of the new applicants, with the median and codes of training.
-- uses: prepared_features
SELECT sk_id_curr, block, feature, trained_value AS value FROM prepared_features WHERE split = 'test'
