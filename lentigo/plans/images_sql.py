"""DuckDB reference query for the image job that does not decode images."""

GATHER_SAMPLE = """
    SELECT pattern, fold, epoch, phase, image_id, target, octet_length(content) AS n_bytes, content
    FROM (SELECT DISTINCT pattern, fold, epoch, phase, image_id FROM epoch_logits)
        LEFT JOIN train_metadata USING (image_id) LEFT JOIN train_images USING (image_id)
"""
