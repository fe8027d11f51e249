SELECT model_id FROM model_releases ORDER BY published_at DESC, model_id DESC LIMIT 1
