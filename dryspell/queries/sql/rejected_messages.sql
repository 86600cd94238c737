-- The other messages, with their reasons.
-- uses: judged_messages
SELECT msg_offset, arrived_at, reason, payload FROM judged_messages WHERE reason IS NOT NULL
