SELECT DISTINCT * FROM rating_updates WHERE received_at > published_at + INTERVAL 24 HOUR
