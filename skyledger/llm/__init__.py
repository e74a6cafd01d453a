"""Text corpus preparation for language-model training: extraction, scanning, deduplication, mixing and packing."""
