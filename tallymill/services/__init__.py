"""Response processing and health monitoring for external API calls."""
