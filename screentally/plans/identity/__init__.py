"""Identity resolution: device-to-account mappings, households and account profiles."""
