"""Text corpus preprocessing for language model training.

| Step        | Modules                                     |
| ----------- | ------------------------------------------- |
| Score       | `language`, `fertility`, `toxicity`         |
| Deduplicate | `lines`, `jaccard`, `embeddings`            |
| Export      | `chat`, `mixing`, `packing`, `token_files`  |

Document tables have an integer `doc_id` column and a `text` column. Nothing else in matflow imports this package.
"""
