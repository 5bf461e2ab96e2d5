"""Jobs for stored profiles and the LLM briefings generated from them. No external service is called."""
