-- The solver's feed with NaN and infinity as null.
SELECT * REPLACE (if(isfinite(mw), mw, NULL) AS mw) FROM schedule_feed
