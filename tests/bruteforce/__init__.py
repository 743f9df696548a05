"""Pure-Python reference implementations of every deterministic job, operating on lists of rows.

These implementations share no code with the library. Each takes its input as ``InMemoryTables`` and returns
tuples in the job's column order.
"""

from tests.bruteforce import (
    agents,
    billing,
    campaigns,
    conversations,
    files,
    knowledge,
    post_call,
    reports,
    telephony,
)

# Columns that depend on random sampling or model output, which the reference implementations omit.
NONDETERMINISTIC_COLUMNS = {
    "claim_next_batch": ["queued_run_id"],
    "embed_chunks": ["embedding_model", "embedding"],
    "extract_call_variables": ["value", "error"],
    "qa_eligibility": ["sampled"],
    "review_calls": ["sampled", "tags", "score", "summary", "sentiment", "error"],
    "review_stored_conversations": [
        "sampled",
        "tags",
        "score",
        "summary",
        "sentiment",
        "error",
    ],
    "summarize_nodes": ["summary"],
    "summarize_prior_conversation": ["summary", "error"],
}


def get_reference_implementation(job_name):
    """Return a job's reference implementation, or None if the job is nondeterministic."""
    modules = (
        agents,
        billing,
        campaigns,
        conversations,
        files,
        knowledge,
        post_call,
        reports,
        telephony,
    )
    return next(
        (getattr(module, job_name) for module in modules if hasattr(module, job_name)),
        None,
    )
