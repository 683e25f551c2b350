-- Merging batch by batch ends where scoring the whole history does.
-- uses: rfm_segments
SELECT * FROM rfm_segments
