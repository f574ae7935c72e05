"""The data products: supply, volume, users, block counts and their refresh jobs."""
