FROM $parsed_startups
